"""Analytics beyond the month-end close: other costing methods, graphs, sketches and ML models."""
