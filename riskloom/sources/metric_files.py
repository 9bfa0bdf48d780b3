"""Parse the JSON metric files produced by training runs into a common schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite
from riskloom.functions.sql import aliased_columns
from riskloom.operators.frames import spread

METRIC_COLUMNS = ("threshold", "roc_auc", "accuracy", "precision", "recall", "f1")

_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_RECORD_FIELDS_DDL = ", ".join(
    f"`~{key}`: string" for key in ("model_name", "run_id", *METRIC_COLUMNS, "f1_score")
)
_ENVELOPE_SCHEMA = (
    f"items array<struct<fence: string, {_RECORD_FIELDS_DDL}>>, _corrupt string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "_corrupt",
}


def parse_metric_files(files_df: DataFrame, finite_only: bool = False) -> DataFrame:
    """Parse each file (`file_id`, `written_at`, `body`) into one row, adding `is_valid` and the record's fields.

    A file is valid if it contains exactly one JSON object with string `model_name` and `run_id`. Missing, NaN and
    non-numeric metrics become null, as do infinite ones when `finite_only` is set. A null `f1` falls back to
    `f1_score`, which is written by runs that use the default decision rule.

    `from_json` coerces between strings and numbers and ignores content after the first value. To detect both, every
    string is prefixed with `~` and the body is parsed between two hash-based sentinels that it cannot spoof.
    """
    tagged_body_expr = f"""regexp_replace(body, r'{_JSON_STRING_PATTERN}', '"~$1"')"""
    sentinel_expr = """'{"fence":"' || md5(body) || '"}'"""
    envelope_expr = f"""'{{"items":[' || concat_ws(',', {sentinel_expr}, {tagged_body_expr}, {sentinel_expr}) || ']}}'"""
    is_valid = """json._corrupt IS NULL AND json.items.fence = array(md5(body), NULL, md5(body))
        AND startswith(get(json.items, 1).`~model_name`, '~') AND startswith(get(json.items, 1).`~run_id`, '~')"""
    # The generator blocks filter pushdown, so each body is parsed only once regardless of the downstream query.
    parsed_df = spread(files_df).withColumn(
        "json",
        F.explode(
            F.array(
                F.from_json(
                    F.expr(envelope_expr), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS
                )
            )
        ),
    )
    metric_exprs = {
        name: (
            finite(_numeric_field_expr(name))
            if finite_only
            else _numeric_field_expr(name)
        )
        for name in (*METRIC_COLUMNS, "f1_score")
    }
    metric_exprs["f1"] = (
        f"coalesce({metric_exprs['f1']}, {metric_exprs.pop('f1_score')})"
    )
    return parsed_df.selectExpr(
        "*", f"if({is_valid}, get(json.items, 1), NULL) AS record"
    ).select(
        "file_id",
        "written_at",
        *aliased_columns(
            is_valid="record IS NOT NULL",
            model_name="substring(record.`~model_name`, 2)",
            run_id="substring(record.`~run_id`, 2)",
            decision_rule=f"if(record IS NULL, NULL, nvl2({metric_exprs['threshold']}, 'optimal', 'default'))",
            **metric_exprs,
        ),
        "body",
    )


def _numeric_field_expr(key: str) -> str:
    """Build SQL that casts the field `key` to double. Tagged strings become null.

    Quotes are trimmed because the parser adds them around a bare Infinity.
    """
    return f"""nanvl(try_cast(btrim(record.`~{key}`, '"') AS double), NULL)"""
