"""Per-submission decisions: validation, the upload plan and the drain outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropdrain.config import DEFAULT_INFIX
from dropdrain.operators.metadata import TARGET_IDENTIFIER, field_entry, json_object, level_of

#: Reasons a submission cannot be delivered, in the order they are checked.
REJECT_ORDER = ("missing_package", "read_error", "malformed_xml", "bad_identifier", "unknown_type",
                "missing_target", "bad_target", "missing_data_file")


def validate(joined: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (first that applies, or null) and ``identifier`` (the target
    item, only when the submission is valid) to submissions joined with their package."""
    ident = field_entry(F.col("translated"), TARGET_IDENTIFIER)
    kind, value = ident["kind"], ident["value"]
    missing_target = ident.isNull() | ((kind == "bool") & (value == "false"))
    bad_target = (kind == "bool") | (kind == "list") | value.contains("/") | value.isin(".", "..")
    reason = (
        F.when(F.col("package").isNull(), F.lit("missing_package"))
        .when(~F.coalesce(F.col("has_content"), F.lit(False)), F.lit("read_error"))
        .when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(missing_target, F.lit("missing_target"))
        .when(bad_target, F.lit("bad_target"))
        .when(F.col("data_file").isNull(), F.lit("missing_data_file"))
    )
    # Both expressions read the input's package-level reject_reason, which is kept as
    # package_reject while reject_reason becomes the submission's.
    return (
        joined.withColumns({"package_reject": F.col("reject_reason"), "reject_reason": reason})
        .withColumn("identifier", F.when(F.col("reject_reason").isNull(), value))
    )


def upload_name(identifier: Column, data_file: Column, infix: str = DEFAULT_INFIX) -> Column:
    return F.concat(identifier, F.lit(infix), data_file)


def file_metadata(translated: Column, name: Column, titles: list[str]) -> Column:
    """Compact JSON object of the file-level fields plus 'name', keys in byte order."""
    file_level = F.filter(translated, lambda x: (level_of(x["field"], titles) == "file") & (x["field"] != "name"))
    named = F.concat(file_level, F.array(F.struct(F.lit("name").alias("field"), F.lit("string").alias("kind"),
                                                  name.alias("value"))))
    return json_object(named)


def with_plan(validated: DataFrame, titles: list[str], infix: str = DEFAULT_INFIX) -> DataFrame:
    """Add ``name`` and ``file_metadata`` to valid submissions (null for rejected ones)."""
    name = F.when(F.col("reject_reason").isNull(), upload_name(F.col("identifier"), F.col("data_file"), infix))
    return validated.withColumn("name", name).withColumn(
        "file_metadata", F.when(F.col("name").isNotNull(), file_metadata(F.col("translated"), F.col("name"), titles)))


def drain_outcome(planned: DataFrame, completion: DataFrame | None) -> DataFrame:
    """Add ``outcome``: 'paused', a reject reason, 'completed' or 'delivery_failed'.

    ``planned`` carries ``paused``; ``completion`` holds (bucket, sid, completed) for the
    run's receipts, or is None if ``planned`` has ``completed`` already. identifier and
    name are kept only for submissions that reached delivery.
    """
    joined = planned if completion is None else planned.join(completion, ["bucket", "sid"], "left")
    reached = ~F.col("paused") & F.col("reject_reason").isNull()
    outcome = (
        F.when(F.col("paused"), F.lit("paused"))
        .when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.coalesce(F.col("completed"), F.lit(False)), F.lit("completed"))
        .otherwise(F.lit("delivery_failed"))
    )
    return joined.withColumns({
        "outcome": outcome,
        "identifier": F.when(reached, F.col("identifier")),
        "name": F.when(reached, F.col("name")),
    })
