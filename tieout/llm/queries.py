"""Predefined reports over a folder containing the ``documents``, ``benchmark`` and ``embeddings`` tables.

Each report applies one operator to a whole table and reduces long outputs to digests, so runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    explode,
    lit,
    lower,
    lpad,
    octet_length,
    sequence,
    sha2,
    transform,
)

from tieout.llm import (
    curriculum,
    decontamination,
    language,
    licenses,
    personal_data,
    sharding,
    simhash,
    vector_search,
)
from tieout.llm.corpus import stored, text_or_empty
from tieout.llm.line_dedup import LineIndex

# Source weights at the start, middle and end of training (means 5, 2 and 1). The mix shifts toward low-weight sources.
SCHEDULES = ((6.0, 5.0, 4.0), (1.5, 2.0, 2.5), (0.5, 1.0, 1.5))
SHARDS = 16

_FOLDS, _HELD_OUT_FOLD = 3, 1
_VECTOR_SCALE = 1024
_QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _format_struct_array(items: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between ``fields`` and commas between structs."""
    return array_join(
        transform(items, lambda item: concat_ws(":", *(item[name] for name in fields))),
        ",",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of all. The other third is marked ``held_out``."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(
        _HELD_OUT_FOLD
    )
    predictions = language.identify_languages(
        docs, language.learn_prototypes(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbors by fixed-point inner product for each embedding whose ID is divisible by 100."""
    vector = vector_search.to_fixed_point(col("embedding"), _VECTOR_SCALE)
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return vector_search.top_k(
        vector_search.build_index(vectors),
        vectors.filter(col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0),
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which benchmark items they match."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_struct_array(col("spans"), "start", "end").alias("word_spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's unobfuscated PII matches by kind, and list all spans, including obfuscated ones."""
    detections = personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.withColumn(
        "plain", F.filter("spans", lambda span: ~span["disguised"])
    ).select(
        "doc_id",
        *map(count_spans, personal_data.KINDS),
        sha2(_format_struct_array(col("plain"), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array(col("spans"), "kind", "start", "end").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many boilerplate lines are removed from each document, with a digest of the cleaned text."""
    _, cleaned = LineIndex.dedup(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, and when it first appears in training."""
    docs = read_table(spark, folder, "documents")
    steps = curriculum.training_steps(
        curriculum.plan_mix(docs, curriculum.cycle_schedules(docs, SCHEDULES))
    )
    per_document = steps.groupBy(
        "identity", "source", "n_rows", "size", "source_size", "target"
    ).agg(
        count("step").alias("copies"),
        F.min("position").alias("first_position"),
        F.min("step").alias("first_step"),
    )
    return per_document.withColumn(
        "repeat", explode(sequence(lit(1), "n_rows"))
    ).select(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "first_position",
        "first_step",
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document declares, with the highest coverage and each match's span."""
    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("matches").cast("long").alias("n_matches"),
        array_join(array_sort(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        _format_struct_array(col("matches"), "license", "start", "end").alias("spans"),
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one, with each document's size and checksum."""
    size = octet_length(text_or_empty()).cast("long") + 1
    checksum = crc32(text_or_empty())
    docs = read_table(spark, folder, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    return sharding.assign_shards(stored(docs), SHARDS).select(
        *docs.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
