"""Column expressions shared by the jobs; all are built-in Spark expressions, so they stay in generated code."""

from stellate.functions.columns import (
    code_points,
    concat_text,
    date_key,
    money,
    norm_key,
    parse_dotted_date,
    upper_rtrim,
)

__all__ = ["code_points", "concat_text", "date_key", "money", "norm_key", "parse_dotted_date", "upper_rtrim"]
