"""Land downloaded response bodies as named export files.

``responses`` follows the schema of the ``export_responses`` input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from spendlens.functions.sniffing import detect_format
from spendlens.schema import FILE_PREFIX
from spendlens.sources.archives import extract_first_member


def land_responses(responses: DataFrame) -> DataFrame:
    """Add ``status``, ``format`` and ``file_name``, and replace ``content`` with the file's bytes.

    The status is ``landed``, ``failed`` or ``bad_archive``; only landed rows have a file name and
    content. For archives other than workbooks, the first member's name and content are used.
    """
    is_success = expr("http_status < 400 AND content IS NOT NULL")
    status_sql = """CASE
        WHEN format IS NULL THEN 'failed'
        WHEN format = 'zip' AND _member IS NULL THEN 'bad_archive'
        ELSE 'landed'
    END"""
    default_name = f"'{FILE_PREFIX}' || window_label || '.' || format"
    return (
        responses.withColumn(
            "format", when(is_success, detect_format("content", "content_type"))
        )
        .withColumn(
            "_member", extract_first_member(expr("if(format = 'zip', content, NULL)"))
        )
        .withColumn("status", expr(status_sql))
        .withColumn("format", expr("if(_member.is_workbook, 'xlsx', format)"))
        .withColumns(
            {
                "file_name": expr(
                    f"if(status = 'landed', nvl(_member.name, {default_name}), NULL)"
                ),
                "content": expr(
                    "if(status = 'landed', nvl(_member.content, content), NULL)"
                ),
            }
        )
        .drop("_member")
    )


def get_latest_response_ids(
    responses: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the latest ``response_id`` per group, without shuffling response bodies."""
    latest_id = expr("max(struct(fetched_at, response_id)).response_id AS response_id")
    return responses.groupBy(*group_cols).agg(latest_id)
