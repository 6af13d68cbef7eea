"""Queries for listing, searching and correcting buyer, vendor and category names."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import names
from spendlens.operators.anomalies import find_anomalies
from spendlens.plans.shared import flags_sql
from spendlens.sources.inputs import read_input_ledger, read_input

SEARCH_TEXT = "ÓN"

_NAMES_CTE = """
WITH mentions AS (
    SELECT unnest(['buyer', 'vendor', 'category']) AS dim, unnest([buyer, vendor, category]) AS name
    FROM ledger_lines
), names AS (
    SELECT dim, name, count(*) AS line_count FROM mentions WHERE name IS NOT NULL GROUP BY ALL
)"""


def dimension_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted filter options: all years and the first 1,500 names of each dimension.

    Options are listed separately for the ledger and its anomaly flags, identified by ``source``.
    """
    ledger = read_input_ledger(spark, data_dir)
    return names.list_options(ledger, find_anomalies(ledger))


DIMENSION_OPTIONS_SQL = f"""
WITH sources AS (
    SELECT 'ledger' AS source, year(paid_on) AS year, buyer, vendor, category FROM ledger_lines
    UNION ALL
    SELECT 'flags', year, buyer, vendor, category FROM ({flags_sql()})
), choices AS (
    SELECT DISTINCT source, unnest(['year', 'buyer', 'vendor', 'category']) AS dim,
        unnest([year::VARCHAR, buyer, vendor, category]) AS option_value
    FROM sources
)
SELECT *, row_number() OVER (
        PARTITION BY source, dim ORDER BY if(dim = 'year', option_value::INT, 0), option_value
    )::INT AS pos
FROM choices WHERE option_value IS NOT NULL QUALIFY dim = 'year' OR pos <= 1500
"""


def name_search(
    spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT
) -> DataFrame:
    """Return the first 50 names per dimension that contain ``text``, to find spelling variants.

    Matching is case-insensitive but accent-sensitive.
    """
    return names.search_names(read_input_ledger(spark, data_dir), text)


NAME_SEARCH_SQL = f"""{_NAMES_CTE}
SELECT dim, row_number() OVER (PARTITION BY dim ORDER BY name)::INT AS pos, name
FROM names WHERE contains(lower(name), lower('{SEARCH_TEXT}')) QUALIFY pos <= 50
"""


def corrupt_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for corrupted names that have no existing fix.

    Encoding errors replace non-ASCII characters with ``?`` or U+FFFD. Candidates are the intact
    names that would produce the same corrupted string, and the one with the highest line count is
    suggested.
    """
    fixes = read_input(spark, data_dir, "name_fixes")
    return names.propose_fixes(read_input_ledger(spark, data_dir), fixes)


CORRUPT_NAME_CANDIDATES_SQL = rf"""{_NAMES_CTE}, marked AS (
    SELECT *, replace(name, chr(65533), '?') AS marked FROM names
), damaged AS (
    SELECT *, array_to_string(
            list_transform(string_split(marked, '?'), lambda part: regexp_escape(part)),
            '[^\x00-\x7F]'
        ) AS pattern
    FROM marked WHERE contains(marked, '?') AND name NOT IN (SELECT bad_name FROM name_fixes)
)
SELECT d.dim, d.name AS damaged_name, d.line_count, count(i.name) AS candidate_count,
    first(i.name ORDER BY i.line_count DESC, i.name) AS suggested_name
FROM damaged d LEFT JOIN marked i ON d.dim = i.dim AND NOT contains(i.marked, '?')
    AND regexp_replace(d.name, '[^!-~]|\?', '', 'g') = regexp_replace(i.name, '[^!-~]', '', 'g')
    AND regexp_full_match(i.name, pattern)
GROUP BY ALL
"""


def provider_name_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for name variants that share a provider ID.

    Each variant is mapped to the ID's canonical name, with both line counts as evidence. The
    canonical name must be clean and not remapped by an existing fix. This also detects renames that
    string similarity would miss.
    """
    fixes = read_input(spark, data_dir, "name_fixes")
    return names.propose_fixes_from_ids(
        read_input(spark, data_dir, "provider_lines"), fixes
    )


PROVIDER_NAME_FIXES_SQL = f"""
WITH mentions AS (
    SELECT unnest(['buyer', 'vendor', 'category']) AS dim,
        unnest([org_id, vendor_id, type_id]) AS provider_id,
        unnest([buyer, vendor, category]) AS bad_name
    FROM provider_lines
), spellings AS (
    SELECT *, count(*) AS bad_lines FROM mentions
    WHERE provider_id IS NOT NULL AND bad_name IS NOT NULL GROUP BY ALL
), best AS (
    SELECT DISTINCT ON (dim, provider_id) dim, provider_id, bad_name AS good_name,
        bad_lines AS good_lines
    FROM spellings ANTI JOIN name_fixes USING (bad_name)
    WHERE NOT regexp_matches(bad_name, '[{names.CORRUPTION_MARKERS}]|{names.DIRTY_NAME_PATTERN}')
    ORDER BY bad_name NOT IN (SELECT f.good_name FROM name_fixes f),
        bad_name IN (upper(bad_name), lower(bad_name)), bad_lines DESC, bad_name
), certain AS (
    FROM spellings QUALIFY count(*) OVER (PARTITION BY bad_name) = 1
)
SELECT dim, provider_id, bad_name, good_name, bad_lines, good_lines
FROM certain JOIN best USING (dim, provider_id)
WHERE bad_name <> good_name AND bad_name NOT IN (SELECT bad_name FROM name_fixes)
"""


def name_fix_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name fix transitively to its final name, for auditing the mapping.

    Fixes are applied in a single pass, so chains with multiple ``hops`` should be flattened and
    cycles (``in_loop``) corrected. ``line_count`` is the number of ledger lines affected.
    """
    fixes = read_input(spark, data_dir, "name_fixes")
    return names.audit_fixes(read_input_ledger(spark, data_dir), fixes)


NAME_FIX_CLOSURE_SQL = """
WITH RECURSIVE chains AS (
    SELECT bad_name, good_name AS final_name, 1 AS hops FROM name_fixes
    WHERE good_name NOT IN (SELECT bad_name FROM name_fixes)
    UNION ALL
    SELECT f.bad_name, final_name, hops + 1 FROM name_fixes f JOIN chains c
        ON f.good_name = c.bad_name
), mentions AS (
    SELECT unnest(list_distinct([buyer, vendor, category])) AS name FROM ledger_lines
)
SELECT bad_name, final_name, hops, hops IS NULL AS in_loop,
    (SELECT count(*) FROM mentions WHERE name = bad_name) AS line_count
FROM name_fixes LEFT JOIN chains USING (bad_name)
"""
