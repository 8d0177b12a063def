"""Standardization of raw interactions.

Order of rules: drop rows with a missing target, reduce each compound text
to its largest fragment, look that fragment up in the compound table to get
the canonical form, drop rows without one, then merge repeated
(dataset, compound, target) measurements into one median label.

Expensive per-text work runs once per distinct compound text: the distinct
texts are normalized and looked up, and the result is joined back to the rows
(adaptive execution broadcasts that lookup when it is measured small, and
otherwise splits the hot compounds of the sort-merge join). Rows are joined and
merged with short keys in place of the raw compound texts and target sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.functions import keys as K
from pairfold.operators.dedupe import merge_repeats, nan_to_null
from pairfold.operators.long_texts import on_short_texts, text_key, with_texts
from pairfold.operators.quantiles import exact_median
from pairfold.sources.tables import require_columns

PAIR_KEY = ["dataset", "drug_smiles", "target_sequence"]
STANDARD_COLUMNS = ["dataset", "drug_id", "drug_smiles", "target_id",
                    "target_sequence", "affinity_label"]


def clean_keys(raw: DataFrame) -> DataFrame:
    """Distinct non-null compound texts with their cleaned form."""
    return (raw.select("drug").where(F.col("drug").isNotNull()).distinct()
            .select("drug", K.clean_key("drug").alias("clean_drug")))


def largest_fragments(raw: DataFrame) -> DataFrame:
    """Distinct non-null compound texts with their heaviest fragment."""
    lf = K.largest_fragment_struct("drug")
    return (raw.select("drug").where(F.col("drug").isNotNull()).distinct()
            .select("drug", lf["fragment"].alias("fragment"),
                    lf["heavy_atoms"].alias("heavy_atoms")))


def canonical_lookup(drugs: DataFrame, compound_map: DataFrame) -> DataFrame:
    """Map each distinct compound text to its canonical form.

    ``status`` is 'blank' (no fragment), 'no_entry' (fragment not in the map),
    'unparsable' (map row without canonical form) or 'ok'.
    """
    frags = largest_fragments(drugs)
    cmap = compound_map.select(F.col("smiles").alias("fragment"), "canonical_smiles",
                               F.lit(True).alias("_in_map"))
    return (frags.join(cmap, "fragment", "left")
            .select("drug", "canonical_smiles",
                    F.when(F.col("fragment").isNull(), "blank")
                     .when(F.col("_in_map").isNull(), "no_entry")
                     .when(F.col("canonical_smiles").isNull(), "unparsable")
                     .otherwise("ok").alias("status")))


def group_keys(compound_map: DataFrame) -> DataFrame:
    """Scaffold group of each canonical compound, the compound itself without one."""
    canon = (compound_map.select("canonical_smiles")
             .where(F.col("canonical_smiles").isNotNull()).distinct())
    scaff = compound_map.select(F.col("smiles").alias("canonical_smiles"),
                                F.nullif(F.col("scaffold"), F.lit("")).alias("_scaffold"))
    return (canon.join(scaff, "canonical_smiles", "left")
            .select("canonical_smiles",
                    F.coalesce("_scaffold", "canonical_smiles").alias("group_key"),
                    F.col("_scaffold").isNotNull().alias("has_scaffold")))


def with_group_key(pairs: DataFrame, groups: DataFrame, drug_col: str = "drug_smiles",
                   out: str = "group_key") -> DataFrame:
    """Attach the scaffold group of ``drug_col`` (falls back to the compound).

    Pairs that were standardized with their groups have them in ``group_key``, so they aren't joined again.
    """
    if drug_col == "drug_smiles" and "group_key" in pairs.columns:
        return pairs.withColumn(out, F.col("group_key"))
    g = groups.select(F.col("canonical_smiles").alias(drug_col), F.col("group_key").alias("_gk"))
    return (pairs.join(g, drug_col, "left")
            .withColumn(out, F.coalesce("_gk", drug_col)).drop("_gk"))


def dedupe_pairs(raw: DataFrame) -> DataFrame:
    """Merge raw rows of one (dataset, drug, target) text triple, without cleaning."""
    kept = raw.where(F.col("drug").isNotNull() & F.col("target").isNotNull())
    return on_short_texts(kept, "target", lambda rows: merge_repeats(
        rows, ["dataset", "drug", "target"], any_of=("drug_id", "target_id"), count_as="n_rows")).select(
        "dataset", "drug", "target", "n_rows", "affinity_label", "drug_id", "target_id")


def _annotated(raw: DataFrame, compound_map: DataFrame) -> DataFrame:
    """Raw rows with their target check and canonical compound (null when dropped)."""
    require_columns(raw, ["dataset", "drug_id", "drug", "target_id", "target", "y"], "raw interactions")
    rows = raw.select("dataset", "drug", text_key("target").alias("_target"), K.is_missing_target("target").alias("_target_missing"))
    lookup = canonical_lookup(raw.where(~K.is_missing_target("target")), compound_map)
    ok = lookup.where(F.col("status") == "ok").select("drug", "canonical_smiles")
    return rows.join(ok, "drug", "left")


def keyed_rows(raw: DataFrame, *columns) -> DataFrame:
    """Dataset, keys of the compound text and the target sequence, and ``columns`` of the raw rows with a target."""
    require_columns(raw, ["dataset", "drug_id", "drug", "target_id", "target", "y"], "raw interactions")
    return raw.where(~K.is_missing_target("target")).select(
        "dataset", text_key("drug").alias("_drug"), text_key("target").alias("target_sequence"), *columns)


def compound_texts(raw: DataFrame) -> DataFrame:
    """The compound texts of all rows with a target."""
    return raw.where(~K.is_missing_target("target")).select("drug")


def compound_lookup(drugs: DataFrame, compound_map: DataFrame, grouped: bool = False) -> DataFrame:
    """Canonical compound of each distinct compound text's key, ``grouped`` with its scaffold group."""
    require_columns(compound_map, ["smiles", "canonical_smiles", "scaffold"], "compound map")
    lookup = (canonical_lookup(drugs, compound_map).where(F.col("status") == "ok")
              .select(text_key("drug").alias("_drug"), F.col("canonical_smiles").alias("drug_smiles")))
    return with_group_key(lookup, group_keys(compound_map)) if grouped else lookup


def with_compounds(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """The ``keyed_rows`` whose compound ``compound_lookup`` found."""
    return rows.join(lookup, "_drug").drop("_drug")


def kept_rows(raw: DataFrame, compound_map: DataFrame, *columns, grouped: bool = False) -> DataFrame:
    """Dataset, drug_smiles, key of the target sequence and ``columns`` of the raw rows that standardization keeps.

    ``grouped`` adds ``group_key``, the scaffold group, looked up once per distinct compound text.
    """
    return with_compounds(keyed_rows(raw, *columns), compound_lookup(compound_texts(raw), compound_map, grouped))


def target_texts(raw: DataFrame) -> DataFrame:
    """The target sequences of all rows that have one."""
    return raw.select("target").where(~K.is_missing_target("target"))


def made_from(columns: list[str]) -> list[Column]:
    """What ``columns`` of the standardized pairs are made from in the raw rows."""
    sources = {"drug_id": K.normalize_drug_id("drug_id").alias("drug_id"), "target_id": F.col("target_id"), "affinity_label": F.col("y")}
    return [c for name, c in sources.items() if name in columns]


def measurements(raw: DataFrame, compound_map: DataFrame, columns: list[str]) -> DataFrame:
    """The kept rows with what ``columns`` of the standardized pairs are made from, ``group_key`` among them if wanted."""
    return kept_rows(raw, compound_map, *made_from(columns), grouped="group_key" in columns)


def merge_measurements(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the pairs that ``measurements`` found, with keys in place of their target sequences."""
    any_of = tuple(c for c in ("drug_id", "target_id", "group_key") if c in columns)
    return merge_repeats(rows, PAIR_KEY, "y" if "affinity_label" in columns else None, any_of=any_of).select(*columns)


def merged_pairs(raw: DataFrame, compound_map: DataFrame, grouped: bool = False) -> DataFrame:
    """The standardized pairs with keys in place of their target sequences."""
    columns = STANDARD_COLUMNS + ["group_key"] * grouped
    return merge_measurements(measurements(raw, compound_map, columns), columns)


def standardize(raw: DataFrame, compound_map: DataFrame, grouped: bool = False) -> DataFrame:
    """Clean, canonicalize and merge raw interactions into unique pairs, ``grouped`` with their scaffold groups."""
    return with_texts(merged_pairs(raw, compound_map, grouped), target_texts(raw), "target_sequence")


def drop_report(raw: DataFrame, compound_map: DataFrame,
                standardized: DataFrame | None = None) -> DataFrame:
    """Rows in, dropped per reason, merged as repeats and written, per dataset.

    Rows are first counted by pair, and each pair is one row written, unless ``standardized`` has those.
    """
    ann = _annotated(raw, compound_map)
    kept = ~F.col("_target_missing") & F.col("canonical_smiles").isNotNull()
    pair = [] if standardized is not None else [F.when(kept, F.col("canonical_smiles")).alias("_drug"), F.when(kept, F.col("_target")).alias("_key")]
    rows = ann.groupBy("dataset", "_target_missing", kept.alias("_kept"), *pair).agg(F.count(F.lit(1)).alias("_n"))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("_n"))), F.lit(0).cast("bigint"))
    counts = rows.groupBy("dataset").agg(
        F.sum("_n").alias("rows_in"),
        total(F.col("_target_missing")).alias("dropped_target"),
        total(~F.col("_target_missing") & ~F.col("_kept")).alias("dropped_drug"),
        F.count_if("_kept").alias("rows_out"))
    if standardized is not None:
        out = standardized.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows_out"))
        counts = counts.drop("rows_out").join(out, "dataset", "left").fillna(0, ["rows_out"])
    return counts.select("dataset", "rows_in", "dropped_target", "dropped_drug",
                         (F.col("rows_in") - F.col("dropped_target") - F.col("dropped_drug")
                          - F.col("rows_out")).alias("merged"), "rows_out")


def label_profile(standardized: DataFrame) -> DataFrame:
    """Count, nulls, min, max, mean and exact median of the merged label per dataset.

    A dataset is a large group, so the median is the distributed one.
    """
    lab = nan_to_null("affinity_label")
    stats = standardized.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(lab.isNull()).alias("null_labels"),
        F.min(lab).alias("min_label"), F.max(lab).alias("max_label"),
        F.avg(lab).alias("mean_label"))
    med = exact_median(standardized, ["dataset"], "affinity_label", "median_label")
    return stats.join(med, "dataset", "left").select(
        "dataset", "pairs", "null_labels", "min_label", "max_label", "mean_label", "median_label")


def entity_counts(standardized: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs, distinct compounds, scaffold groups and targets per dataset."""
    compounds = with_group_key(standardized.groupBy("dataset", "drug_smiles").agg(F.count(F.lit(1)).alias("_pairs")), groups)
    counts = compounds.groupBy("dataset").agg(
        F.sum("_pairs").alias("pairs"),
        F.count_distinct("drug_smiles").alias("drugs"),
        F.count_distinct("group_key").alias("scaffolds"))
    targets = standardized.groupBy("dataset").agg(F.count_distinct(text_key("target_sequence")).alias("targets"))
    return counts.join(targets, "dataset")


def distinct_entities(standardized: DataFrame, groups: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """Every distinct compound, scaffold group and target with its pair count.

    ``texts`` holds the target sequences when ``standardized`` has keys in their place.
    """
    def counted(rows: DataFrame, kind: str, column: str, pairs: Column) -> DataFrame:
        return rows.groupBy("dataset", F.lit(kind).alias("entity_kind"), F.col(column).alias("entity")).agg(pairs.alias("pairs"))

    drugs = counted(standardized, "drug", "drug_smiles", F.count(F.lit(1)))
    scaffolds = counted(with_group_key(drugs, groups, "entity"), "scaffold", "group_key", F.sum("pairs"))
    targets = counted(standardized, "target", "target_sequence", F.count(F.lit(1)))
    return drugs.unionByName(scaffolds).unionByName(targets if texts is None else with_texts(targets, texts, "entity"))


# ---- reference SQL (DuckDB, tables as views under their names) -------------
# Independent statements of what the standardization queries return, used by
# the tests to check the Spark plans.

_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_FRAGMENTS_CTE = rf"""
cleaned AS (
  SELECT DISTINCT drug,
         nullif(regexp_replace(drug, '^{_WS}+|{_WS}+$', '', 'g'), '') AS clean_drug
  FROM affinity_raw WHERE drug IS NOT NULL
),
pieces AS (
  SELECT drug, clean_drug, list_filter(string_split(clean_drug, '.'), lambda x: x <> '') AS parts FROM cleaned
),
weighted AS (
  SELECT drug, parts[i] AS frag, i,
         len(list_filter(regexp_extract_all(parts[i], '\[[^\]]+\]|Br|Cl|[BCNOPSFI]|[bcnops]'),
                         lambda t: NOT regexp_matches(t, '^\[[0-9]*H[^a-z]'))) AS w
  FROM pieces, range(1, len(parts) + 1) AS r(i)
),
fragments AS (
  SELECT c.drug, arg_max(wt.frag, wt.w * 1000000 - wt.i) AS fragment, max(wt.w) AS heavy_atoms
  FROM cleaned c LEFT JOIN weighted wt USING (drug)
  GROUP BY c.drug
)"""

CLEAN_KEY_SQL = rf"""
WITH {_FRAGMENTS_CTE}
SELECT drug, clean_drug FROM cleaned
"""

LARGEST_FRAGMENT_SQL = rf"""
WITH {_FRAGMENTS_CTE}
SELECT drug, fragment, CAST(heavy_atoms AS INTEGER) AS heavy_atoms FROM fragments
"""

CANONICAL_KEY_SQL = rf"""
WITH {_FRAGMENTS_CTE}
SELECT f.drug, m.canonical_smiles,
       CASE WHEN f.fragment IS NULL THEN 'blank'
            WHEN m.smiles IS NULL THEN 'no_entry'
            WHEN m.canonical_smiles IS NULL THEN 'unparsable'
            ELSE 'ok' END AS status
FROM fragments f LEFT JOIN compound_map m ON m.smiles = f.fragment
"""

GROUP_KEY_SQL = """
SELECT c.canonical_smiles,
       coalesce(nullif(m.scaffold, ''), c.canonical_smiles) AS group_key,
       nullif(m.scaffold, '') IS NOT NULL AS has_scaffold
FROM (SELECT DISTINCT canonical_smiles FROM compound_map WHERE canonical_smiles IS NOT NULL) c
LEFT JOIN compound_map m ON m.smiles = c.canonical_smiles
"""

DEDUPE_PAIRS_SQL = """
SELECT dataset, drug, target, count(*) AS n_rows,
       median(CASE WHEN isnan(y) THEN NULL ELSE y END) AS affinity_label,
       min(drug_id) AS drug_id, min(target_id) AS target_id
FROM affinity_raw WHERE drug IS NOT NULL AND target IS NOT NULL
GROUP BY dataset, drug, target
"""

_STANDARD_CTE = rf"""{_FRAGMENTS_CTE},
kept AS (
  SELECT * FROM affinity_raw WHERE target IS NOT NULL AND target NOT IN ('', 'nan', 'None')
),
canon AS (
  SELECT f.drug, m.canonical_smiles FROM fragments f JOIN compound_map m ON m.smiles = f.fragment
  WHERE m.canonical_smiles IS NOT NULL
),
std_rows AS (
  SELECT k.dataset, regexp_replace(k.drug_id, '^([0-9]+)\.0$', '\1') AS drug_id,
         c.canonical_smiles AS drug_smiles, k.target_id, k.target AS target_sequence,
         CASE WHEN isnan(k.y) THEN NULL ELSE k.y END AS y
  FROM kept k JOIN canon c USING (drug)
),
standardized AS (
  SELECT dataset, min(drug_id) AS drug_id, drug_smiles, min(target_id) AS target_id, target_sequence,
         median(y) AS affinity_label
  FROM std_rows GROUP BY dataset, drug_smiles, target_sequence
),
groups AS ({GROUP_KEY_SQL}),
with_groups AS (
  SELECT s.*, coalesce(g.group_key, s.drug_smiles) AS group_key
  FROM standardized s LEFT JOIN groups g ON g.canonical_smiles = s.drug_smiles
)"""

STANDARDIZE_INTERACTIONS_SQL = f"""
WITH {_STANDARD_CTE}
SELECT dataset, drug_id, drug_smiles, target_id, target_sequence, affinity_label FROM standardized
"""

DROP_REPORT_SQL = f"""
WITH {_STANDARD_CTE},
flags AS (
  SELECT r.dataset,
         (r.target IS NULL OR r.target IN ('', 'nan', 'None')) AS bad_target,
         c.canonical_smiles IS NULL AS bad_drug
  FROM affinity_raw r LEFT JOIN canon c ON c.drug = r.drug
),
counts AS (
  SELECT dataset, count(*) AS rows_in, count(*) FILTER (WHERE bad_target) AS dropped_target,
         count(*) FILTER (WHERE NOT bad_target AND bad_drug) AS dropped_drug
  FROM flags GROUP BY dataset
),
outs AS (SELECT dataset, count(*) AS rows_out FROM standardized GROUP BY dataset)
SELECT c.dataset, c.rows_in, c.dropped_target, c.dropped_drug,
       c.rows_in - c.dropped_target - c.dropped_drug - coalesce(o.rows_out, 0) AS merged,
       coalesce(o.rows_out, 0) AS rows_out
FROM counts c LEFT JOIN outs o USING (dataset)
"""

LABEL_PROFILE_SQL = f"""
WITH {_STANDARD_CTE}
SELECT dataset, count(*) AS pairs, count(*) FILTER (WHERE affinity_label IS NULL) AS null_labels,
       min(affinity_label) AS min_label, max(affinity_label) AS max_label,
       avg(affinity_label) AS mean_label, median(affinity_label) AS median_label
FROM standardized GROUP BY dataset
"""

ENTITY_COUNTS_SQL = f"""
WITH {_STANDARD_CTE}
SELECT dataset, count(*) AS pairs, count(DISTINCT drug_smiles) AS drugs,
       count(DISTINCT group_key) AS scaffolds, count(DISTINCT target_sequence) AS targets
FROM with_groups GROUP BY dataset
"""

DISTINCT_ENTITIES_SQL = f"""
WITH {_STANDARD_CTE}
SELECT dataset, 'drug' AS entity_kind, drug_smiles AS entity, count(*) AS pairs FROM with_groups GROUP BY 1, 3
UNION ALL
SELECT dataset, 'scaffold', group_key, count(*) FROM with_groups GROUP BY 1, 3
UNION ALL
SELECT dataset, 'target', target_sequence, count(*) FROM with_groups GROUP BY 1, 3
"""
