"""Co-occurrence of disease classes and diagnoses within an admission."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.codes import STEM_LENGTH, code_stem
from wardlink.operators.cohort import cohort_stays
from wardlink.operators.graphs import CoOccurrence, connected_components
from wardlink.sources.inputs import open_sources


def class_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stay counts and lift for each pair of fine classes that co-occur in a stay."""
    stays = cohort_stays(open_sources(spark, data_dir))
    network = CoOccurrence(
        stays.selectExpr("hadm_id AS basket", "fine_classes AS items")
    )
    return network.edges().selectExpr(
        "a AS class_a",
        "b AS class_b",
        "shared AS both_stays",
        "a_baskets AS a_stays",
        "b_baskets AS b_stays",
        f"shared * {network.baskets.count()}D / (CAST(a_baskets AS double) * b_baskets) AS lift",
    )


def comorbidity_groups(
    spark: SparkSession, data_dir: str, min_shared: int = 3, union_ratio: int = 12
) -> DataFrame:
    """Group code stems into connected components, linking stems whose admission overlap meets the thresholds."""
    network = _build_diagnosis_network(spark, data_dir)
    return (
        connected_components(network.edges(min_shared, union_ratio))
        .join(network.items, "item")
        .selectExpr(
            *_split_item("item", "icd_version", "code_stem"),
            "baskets AS admission_count",
            *_split_item("component", "group_version", "group_stem"),
            "count(*) OVER (PARTITION BY component) AS group_size",
        )
    )


def comorbidity_centrality(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each code stem, with edges weighted by shared admission count."""
    ranks = _build_diagnosis_network(spark, data_dir).page_rank(steps, damping)
    return ranks.selectExpr(
        *_split_item("item", "icd_version", "code_stem"),
        "neighbour_count",
        "strength",
        "rank AS centrality",
    )


def _build_diagnosis_network(spark: SparkSession, data_dir: str) -> CoOccurrence:
    """Build a co-occurrence network with admissions as baskets and code stems as items.

    Three-character stems bound the basket size. Each item is a two-digit ICD version followed by
    the stem, so items sort by version, then stem.
    """
    diagnoses = open_sources(spark, data_dir)["diagnoses"]
    return CoOccurrence(
        diagnoses.selectExpr(
            "hadm_id AS basket", "icd_version", f"{code_stem('icd_code')} AS stem"
        )
        .filter(f"icd_version IN (9, 10) AND length(stem) = {STEM_LENGTH}")
        .groupBy("basket")
        .agg(
            F.expr(
                "sort_array(collect_set(concat(if(icd_version = 9, '09', '10'), stem))) AS items"
            )
        )
    )


def _split_item(item_col: str, version_alias: str, stem_alias: str) -> tuple[str, str]:
    return (
        f"CAST(substr({item_col}, 1, 2) AS bigint) AS {version_alias}",
        f"substr({item_col}, 3) AS {stem_alias}",
    )
