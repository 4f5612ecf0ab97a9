"""Upload metadata jobs: header normalisation, mapping suggestions and the
resolution of users' mapping edits into a persistent mapping table."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tidesheet.operators.mapping import normalize_headers, resolve_mappings, suggest_mappings
from tidesheet.sources.sheets import read_raw, sql_trim
from tidesheet.sources.workspace import metadata_table_root, read_latest, write_version


def normalize_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised form of every uploaded header."""
    cols = read_raw(spark, base_dir, "sheet_columns").select("upload_id", "position", "original_name")
    return normalize_headers(cols)


NORMALIZE_COLUMN_NAMES_SQL = """
SELECT upload_id, position, original_name,
  regexp_replace(regexp_replace(lower(original_name), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS normalized_name
FROM sheet_columns
"""


def suggest_column_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggested standard field and status for every uploaded header."""
    cols = read_raw(spark, base_dir, "sheet_columns").select("upload_id", "position", "original_name")
    return suggest_mappings(cols)


def resolve_column_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet columns with their deciding (latest) edit applied.

    The edits are merged into a stored table of their own for each ``base_dir``,
    one row per edit, so running again with the same edits changes nothing.
    Names, clashes and rejected uploads always follow from all merged edits; the
    resulting column mappings are stored beside them.
    """
    cols = read_raw(spark, base_dir, "sheet_columns")
    edits = read_raw(spark, base_dir, "mapping_edits")
    root = metadata_table_root(spark, f"column_mappings/{sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}")
    earlier = read_latest(spark, f"{root}/edits")
    if earlier is not None:
        edits = earlier.unionByName(edits).dropDuplicates(["edit_id"])
    return write_version(resolve_mappings(cols, write_version(edits, f"{root}/edits")), f"{root}/columns")


RESOLVE_COLUMN_MAPPINGS_SQL = f"""
WITH cols AS (SELECT DISTINCT ON (upload_id, position) * FROM sheet_columns),
latest AS (
  SELECT upload_id, position, e.a AS action, e.s AS standard_field, e.d AS display_name, edit_count FROM (
    SELECT upload_id, position, count(*) AS edit_count,
      arg_max({{'a': action, 's': standard_field, 'd': display_name}}, (edited_at, edit_id)) AS e
    FROM mapping_edits GROUP BY 1, 2)
),
j AS (
  SELECT c.upload_id, c.position, c.original_name,
    coalesce(lower({sql_trim('l.action')}), 'pending') AS action, l.standard_field, l.display_name,
    coalesce(l.edit_count, 0)::BIGINT AS edit_count
  FROM cols c LEFT JOIN latest l USING (upload_id, position)
),
f AS (
  SELECT *, CASE WHEN action = 'map' AND standard_field IS NOT NULL THEN standard_field
                 WHEN action = 'keep' AND display_name IS NOT NULL THEN display_name
                 WHEN action = 'exclude' THEN NULL
                 ELSE {sql_trim('original_name')} END AS final_name FROM j
),
d AS (
  SELECT *, action <> 'exclude' AND count(*) FILTER (WHERE action <> 'exclude')
      OVER (PARTITION BY upload_id, final_name) > 1 AS duplicate_name FROM f
)
SELECT upload_id, position, original_name, action, final_name, duplicate_name,
  bool_or(duplicate_name) OVER (PARTITION BY upload_id) AS upload_rejected, edit_count
FROM d
"""
