"""Monthly costing pipelines built from operators. Plans are read-only; jobs write their results."""
