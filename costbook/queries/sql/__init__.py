"""DuckDB SQL reference implementations of the queries, used by tests to verify Spark's results.

Each file contains one SELECT template, which supports these placeholders:

- `{name}`: a parameter, an input table or the result of another template.
- `{name@variant}`: that result with a variant's parameter or input overrides.
- `{share(a, b, c)}`: `a * b / c` rounded once to money precision, which requires integer
  arithmetic in DuckDB.
- `{rolled(date)}`: a line's period, based on that date column, after late lines are rolled forward.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

_SQL_DIR = Path(__file__).parent

_DEFAULT_PARAMETERS = {
    "period": "DATE '2019-11-01'",
    "currency": "'CNY'",
    "residual_base": "amount_lc",
}


def _build_next_month_variant(variant: str, period: str) -> dict[str, str]:
    return {
        "period": f"DATE '{period}'",
        "import_invoices": f"{{link_invoices_to_lots@{variant}}}",
        "lot_links": f"{{marked_links@{variant}}}",
        "import_lots": f"{{extended_register@{variant}}}",
        "stock_balances": f"{{closing_balances@{variant}}}",
        "period_settings": f"{{opened_settings@{variant}}}",
    }


def build_later_month_variants(prefix: str = "") -> dict[str, dict[str, str]]:
    """Build the variants for the two months after the `<prefix>first` variant."""
    return {
        f"{prefix}second": _build_next_month_variant(f"{prefix}first", "2019-12-01"),
        f"{prefix}third": _build_next_month_variant(f"{prefix}second", "2020-01-01"),
    }


def _build_document_variant(
    name: str, dated: str, *code_columns: str, **edits: str
) -> dict[str, dict[str, str]]:
    """Build a variant binding `{lines}` to a document table and `{edits}` to its cleanup SQL."""
    for column in code_columns:
        edits[column] = (
            f"translate(trim({column}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
        )
    return {
        name: {
            "lines": name,
            "dated": dated,
            "edits": ", ".join(
                f"if(open, {expr}, {column}) AS {column}"
                for column, expr in edits.items()
            ),
            "untidy": " OR ".join(
                f"{expr} IS DISTINCT FROM {column}" for column, expr in edits.items()
            ),
        }
    }


_UPDATE_TIME_EDITS = {"update_time": "coalesce(update_time, create_time)"}
_DOCUMENT_VARIANTS = {
    **_build_document_variant("store_sales", "sales_date", "store_code", "color_code"),
    **_build_document_variant(
        "goods_receipts",
        "doc_date",
        "location_code",
        "color_code",
        **_UPDATE_TIME_EDITS,
    ),
    **_build_document_variant(
        "stock_movements",
        "doc_date",
        "document_warehouse",
        "recipient_warehouse",
        "color_code",
    ),
    **_build_document_variant("stock_adjustments", "doc_date", "store_code"),
}

_VARIANTS = {
    "first": {},
    **build_later_month_variants(),
    "hkd": {"currency": "'HKD'"},
    "keeping_charges": {"residual_base": "product_cost_amt"},
    "after_reset": {
        "store_sales": "{reset_sales@first}",
        "goods_receipts": "{reset_receipts@first}",
        "stock_movements": "{reset_movements@first}",
        "stock_adjustments": "{reset_adjustments@first}",
    },
    "last_closed": {"period": "DATE '2019-10-01'"},
    **_DOCUMENT_VARIANTS,
    "rolled": {name: f"{{rolled_lines@{name}}}" for name in _DOCUMENT_VARIANTS},
    "tidied": {name: f"{{tidied_lines@{name}}}" for name in _DOCUMENT_VARIANTS},
}

_ROLLED_PERIOD_SQL = r"""if(\1 IS NULL OR allocated_flg IS NOT DISTINCT FROM 1, ap_date, (
    SELECT min(p.ap_date) FROM {period_settings} p
    WHERE p.kind = 'period' AND p.closed <> 1 AND p.ap_date >= date_trunc('month', \1)))"""


def _render_share_sql(match: re.Match[str]) -> str:
    a, b, c = (
        f"(CAST({value} AS DECIMAL(38, 6)) * 1000000)::HUGEINT"
        for value in match.groups()
    )
    magnitude = f"(2 * abs({a} * {b}) + abs({c})) // nullif(2 * abs({c}), 0)"
    millionths = f"sign({a} * {b}) * sign({c}) * ({magnitude})"
    return f"CAST(CAST({millionths} AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(18, 6))"


def expand_template(
    template: str, variants: dict[str, dict[str, str]] | None = None
) -> str:
    """Expand a SELECT template into a single statement over views named after the input tables."""
    all_variants = {**_VARIANTS, **(variants or {})}
    ctes: dict[str, str] = {}

    def resolve_placeholder(name: str, variant: str) -> str:
        replacement = all_variants[variant].get(name, _DEFAULT_PARAMETERS.get(name))
        if replacement:
            return render(replacement, variant)
        sql_path = _SQL_DIR / f"{name}.sql"
        cte_name = f"{name}_{variant}"
        if not sql_path.exists():
            return name
        if cte_name not in ctes:
            ctes[cte_name] = render(sql_path.read_text(encoding="utf-8"), variant)
        return cte_name

    def render(sql: str, variant: str) -> str:
        sql = re.sub(r"\{share\((.+?), (.+?), (.+?)\)\}", _render_share_sql, sql)
        sql = re.sub(r"\{rolled\((.+?)\)\}", _ROLLED_PERIOD_SQL, sql)
        return re.sub(
            r"\{([a-z_]+)(?:@(\w+))?\}",
            lambda match: resolve_placeholder(match[1], match[2] or variant),
            sql,
        )

    ctes["result"] = render(template, "first")
    clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM result"


def names() -> set[str]:
    """Return the names of the available SQL templates."""
    return {sql_path.stem for sql_path in _SQL_DIR.glob("*.sql")}


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    if name not in names():
        raise KeyError(name)
    return expand_template(f"SELECT * FROM {{{name}}}")
