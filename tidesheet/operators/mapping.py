"""Column naming and value harmonisation.

* ``normalize_headers``: the normalised form of uploaded headers.
* ``suggest_mappings``: standard field + status for each header, by exact name,
  alias, then contained alias, against the standard-field vocabulary.
* ``resolve_mappings``: latest user edit per sheet column wins.
* ``apply_mapping``: the mapped view of a dataset (exclude / rename).
* ``match_names``: free-typed names matched to a catalog by a case- and
  spacing-insensitive key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidesheet.functions import name_key, normalize_header, trim_ws


class MappingError(ValueError):
    """A mapping that cannot produce a valid view (for example duplicate names)."""


def match_names(df: DataFrame, name_col: str, catalog: DataFrame, catalog_name: str, catalog_id: str,
                out_col: str | None = None) -> DataFrame:
    """Add ``out_col`` (default ``catalog_id``): the id of the catalog entry
    whose name has the same key as ``df[name_col]``, else null.

    The catalog is reduced to one id per key (the smallest, should two names
    share a key), which Spark broadcasts if it is small.
    """
    out_col = out_col or catalog_id
    keys = (catalog.select(name_key(F.col(catalog_name)).alias("_key"), F.col(catalog_id))
            .where(F.col("_key") != "")
            .groupBy("_key").agg(F.min(catalog_id).alias(out_col)))
    keyed = df.withColumn("_key", name_key(F.col(name_col)))
    return keyed.join(keys, "_key", "left").drop("_key")


def normalize_headers(df: DataFrame, col: str = "original_name", out: str = "normalized_name") -> DataFrame:
    return df.withColumn(out, normalize_header(F.col(col)))


def resolve_mappings(columns: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per sheet column with the deciding (latest) edit applied.

    The deciding edit has the latest ``edited_at``, ties broken by the larger
    ``edit_id``; ``max_by`` over a struct does that in one aggregate without a
    sort. ``final_name`` is the standard field (action map), the display name
    (action keep), else the trimmed original; excluded columns get none.
    Columns of one upload that share a final name are flagged, and the whole
    upload is rejected.
    """
    cols = columns.dropDuplicates(["upload_id", "position"])
    latest = (edits.groupBy("upload_id", "position")
              .agg(F.max_by(F.struct("action", "standard_field", "display_name"),
                            F.struct("edited_at", "edit_id")).alias("e"),
                   F.count(F.lit(1)).alias("edit_count")))
    j = cols.join(latest, ["upload_id", "position"], "left")
    action = F.coalesce(F.lower(trim_ws(F.col("e.action"))), F.lit("pending"))
    j = j.withColumn("action", action)
    final = (F.when((F.col("action") == "map") & F.col("e.standard_field").isNotNull(), F.col("e.standard_field"))
             .when((F.col("action") == "keep") & F.col("e.display_name").isNotNull(), F.col("e.display_name"))
             .when(F.col("action") == "exclude", F.lit(None).cast("string"))
             .otherwise(trim_ws(F.col("original_name"))))
    j = j.withColumn("final_name", final).withColumn("edit_count", F.coalesce("edit_count", F.lit(0)).cast("long"))
    live = F.col("action") != "exclude"
    same = Window.partitionBy("upload_id", "final_name")
    j = j.withColumn("duplicate_name",
                     F.when(live, F.count(F.when(live, 1)).over(same) > 1).otherwise(F.lit(False)))
    j = j.withColumn("upload_rejected", F.max(F.col("duplicate_name").cast("int")).over(
        Window.partitionBy("upload_id")) == 1)
    return j.select("upload_id", "position", "original_name", "action", "final_name",
                    "duplicate_name", "upload_rejected", "edit_count")


def apply_mapping(df: DataFrame, mapping: Mapping[str, str | None]) -> DataFrame:
    """Mapped view: ``mapping[col]`` is the final name, or None to exclude.

    Columns not named in ``mapping`` keep their names; mapped columns absent
    from ``df`` are skipped. Two columns with one final name raise
    ``MappingError`` before any data is read.
    """
    finals: list[tuple[str, str]] = []
    for c in df.columns:
        final = mapping.get(c, c)
        if final is None:
            continue
        finals.append((c, final))
    seen: dict[str, str] = {}
    for c, f in finals:
        if f in seen:
            raise MappingError(f"columns {seen[f]!r} and {c!r} both map to {f!r}")
        seen[f] = c
    return df.select(*[F.col(c).alias(f) for c, f in finals])


# Standard fields and the headers, as staff type them, that mean each of them.
# Where a header fits two fields, the first one is suggested.
FIELD_HEADERS = {
    "address": "address, home address, street",
    "amount_raised": "funds raised, total raised",
    "campaign_name": "campaign, appeal",
    "city": "city, town, location",
    "country": "country",
    "date_of_birth": "birth date, birthday, dob",
    "department": "department, team",
    "donation_amount": "amount, amount donated, donation amount inr, gift amount",
    "donation_date": "date, date of gift, donation date",
    "donor_type": "donor category, type of donor",
    "email": "e mail, email, email id",
    "end_date": "end date, ends on",
    "event_name": "event, event title",
    "external_id": "ref no, reference, uuid",
    "feedback_rating": "feedback, rating, satisfaction",
    "first_name": "first name, given name",
    "full_name": "name, volunteer name",
    "gender": "gender, sex",
    "hours_contributed": "hours, hours logged, participation hours, volunteer hours",
    "internship_role": "position, role",
    "join_date": "date joined, joined on, joining date",
    "last_name": "last name, surname",
    "notes": "comments, description, notes, remarks",
    "performance_score": "performance, score",
    "phone": "contact number, mobile, phone, telephone",
    "skills": "expertise, skills",
    "social_handle": "instagram, linkedin, twitter",
    "start_date": "start date, starts on",
    "state": "province, region, state",
    "volunteer_id": "id, record id, volunteer no",
    "volunteer_status": "status",
    "zip_code": "pin code, postal code, zip",
}

# Headers that say too little to map a column without asking.
VAGUE_HEADERS = ("amount", "date", "hours", "id", "location", "name", "position", "rating", "role", "score", "status")

# Aliases longer than this may match when contained in a header.
CONTAINED_ALIAS_MIN_LEN = 5


def vocabulary(spark: SparkSession) -> DataFrame:
    """The vocabulary as rows: (field, field_order, alias, alias_order)."""
    rows = [(field, i, header, j) for i, (field, headers) in enumerate(FIELD_HEADERS.items())
            for j, header in enumerate(headers.split(", "))]
    return spark.createDataFrame(rows, "field string, field_order int, alias string, alias_order int")


def suggest_mappings(headers: DataFrame, name_col: str = "original_name") -> DataFrame:
    """Suggested standard field and status ('mapped' / 'keep') per header.

    Tier 1: the normalised header equals a field name. Tier 2: the normalised
    header equals the normalised form of an alias. Tier 3: an alias longer than four characters is
    contained in the lower-cased header (status always 'keep'). Vague
    headers only reach 'keep'. Earlier tiers win, then vocabulary order.
    The vocabulary is a fixed table of a few hundred rows, broadcast to the
    headers; tier 3 is a broadcast non-equi join on ``contains``.
    """
    spark = headers.sparkSession
    vocab = vocabulary(spark)
    amb = F.array(*[F.lit(a) for a in VAGUE_HEADERS])
    h = headers.withColumn("_clean", trim_ws(F.lower(F.col(name_col))))
    # The suggestion depends only on the header text: match each distinct text once.
    names = h.select("_clean").distinct().withColumn("_norm", normalize_header(F.col("_clean")))
    fields = vocab.select("field", "field_order").distinct()
    t1 = (names.join(F.broadcast(fields), F.col("_norm") == F.col("field"))
          .select("_clean", "field", F.lit(1).alias("tier"), "field_order", F.lit(0).alias("alias_order"),
                  F.when(F.array_contains(amb, F.col("_norm")), "keep").otherwise("mapped").alias("status")))
    v2 = vocab.withColumn("alias_norm", normalize_header(F.col("alias")))
    t2 = (names.join(F.broadcast(v2), F.col("_norm") == F.col("alias_norm"))
          .select("_clean", "field", F.lit(2).alias("tier"), "field_order", "alias_order",
                  F.when(F.array_contains(amb, F.col("alias")), "keep").otherwise("mapped").alias("status")))
    v3 = vocab.where(F.length("alias") >= CONTAINED_ALIAS_MIN_LEN)
    t3 = (names.join(F.broadcast(v3), F.col("_clean").contains(F.col("alias")))
          .select("_clean", "field", F.lit(3).alias("tier"), "field_order", "alias_order",
                  F.lit("keep").alias("status")))
    best = (t1.unionByName(t2).unionByName(t3)
            .groupBy("_clean")
            .agg(F.min_by(F.struct("field", "status", "tier"),
                          F.struct("tier", "field_order", "alias_order")).alias("b")))
    out = h.join(best, "_clean", "left")
    return out.select(
        *[c for c in headers.columns],
        normalize_header(F.col(name_col)).alias("normalized_name"),
        F.coalesce(F.col("b.status"), F.lit("keep")).alias("mapping_status"),
        F.col("b.field").alias("standard_field"),
        F.col("b.tier").alias("match_tier"),
    )
