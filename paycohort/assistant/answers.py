"""Answer a table of business questions: generate SQL, validate it, execute it, and retry once on error.

The language model is called on the executors. Each distinct statement runs as a separate Spark query
over the whole view. That requires a session, so only the statements are collected to the driver, in batches.
For each result, only the row count and first rows are collected. A failure affects only its own question.
"""

from __future__ import annotations

from functools import partial
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from paycohort.assistant.guard import GuardedView, screen
from paycohort.assistant.language_models import (
    LanguageModel,
    narrate_result,
    generate_sql,
)
from paycohort.operators.frames import union_by_name
from paycohort.operators.skew import salted_join_min
from paycohort.runtime import (
    map_concurrently,
    new_shared_path,
    materialise,
    create_small_df,
    time_limit,
)
from paycohort.schema import DOUBLE, INT, LONG, TEXT, struct

MAX_DISPLAY_ROWS = 20
QUESTIONS_PER_TASK = 64
STATEMENTS_PER_BATCH = 500

_REFUSAL_MESSAGE = (
    "This question was not answered, because only a single SELECT may be run."
)
_CELLS_TYPE = ArrayType(
    struct(row_no=INT, column_no=INT, text_value=TEXT, number_value=DOUBLE)
)
_RESULTS_SCHEMA = struct(
    sql_text=TEXT,
    result=struct(error=TEXT, n_rows=LONG, columns=ArrayType(TEXT), cells=_CELLS_TYPE),
)


def answer_questions(
    view: GuardedView,
    questions_df: DataFrame,
    model: LanguageModel,
    shown_rows: int = MAX_DISPLAY_ROWS,
    max_retries: int = 1,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Return one row per question: the input row in `asked`, its status and the `cells` of the first `shown_rows` rows.

    `status` is `answered`, `refused` or `failed`. Errors are passed back to the model for a retry; refusals are final.
    A statement that runs for more than `timeout_seconds` is cancelled and treated as an error.
    """
    pending_df = questions_df.select(
        F.struct("*").alias("asked"), F.lit(None).cast(TEXT).alias("error")
    )
    completed_dfs = []
    for attempt in range(1, max_retries + 2):
        responses_df = _repartition_questions(pending_df).select(
            "asked", generate_sql(model, "asked", "error").alias("reply")
        )
        screened_df = materialise(screen(responses_df.select("asked", "reply.*")))
        results_df = _execute_statements(
            view,
            screened_df.filter("is_safe").select("sql_text").distinct(),
            shown_rows,
            timeout_seconds,
        )
        error = F.coalesce("failure", "result.error")
        status = (
            F.when(error.isNotNull(), "failed")
            .when(F.col("is_safe"), "answered")
            .otherwise("refused")
        )
        outcomes_df = salted_join_min(
            screened_df, results_df, "sql_text", "asked"
        ).select(
            "asked",
            status.alias("status"),
            F.lit(attempt).alias("attempts"),
            "sql_text",
            "result.n_rows",
            error.alias("error"),
            "result.columns",
            "result.cells",
        )
        outcomes_df = materialise(outcomes_df)
        completed_dfs.append(outcomes_df.filter("status <> 'failed'"))
        pending_df = outcomes_df.filter("status = 'failed'")
    return union_by_name([*completed_dfs, pending_df])


def narrate(outcomes_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a natural-language `answer` to the output of `answer_questions`, calling the model only for answered rows."""
    answered_df = _repartition_questions(outcomes_df.filter("status = 'answered'"))
    narrated_df = materialise(
        answered_df.withColumn(
            "told", narrate_result(model, "asked", "columns", "cells")
        )
    )
    answer = F.coalesce(
        F.concat(F.lit("The result could not be put into words: "), "told.failure"),
        F.concat(F.lit("No working statement was found for this question: "), "error"),
        F.when(F.col("status") == "refused", _REFUSAL_MESSAGE),
        "told.text",
    )
    status = F.when(F.isnull("told.failure"), F.col("status")).otherwise("failed")
    output_columns = {
        "answer": answer,
        "status": status,
        "error": F.coalesce("told.failure", "error"),
    }
    return (
        union_by_name([narrated_df, outcomes_df.filter("status <> 'answered'")])
        .withColumns(output_columns)
        .drop("told")
    )


def _repartition_questions(questions_df: DataFrame) -> DataFrame:
    """Repartition by row count, since model calls take far longer per byte than Spark assumes when sizing tasks."""
    return questions_df.repartition(
        questions_df.count() // QUESTIONS_PER_TASK + 1, "asked"
    )


def _execute_statements(
    view: GuardedView,
    statements_df: DataFrame,
    shown_rows: int,
    timeout_seconds: float | None,
) -> DataFrame:
    """Execute the statements in batches and return the `result` of each, staged in the shared directory."""
    spark = statements_df.sparkSession
    staging_dir = None
    row_iterator = statements_df.toLocalIterator()
    while batch := [row.sql_text for row in islice(row_iterator, STATEMENTS_PER_BATCH)]:
        results = map_concurrently(
            partial(
                _execute_statement,
                view,
                shown_rows=shown_rows,
                timeout_seconds=timeout_seconds,
            ),
            batch,
        )
        staging_dir = staging_dir or new_shared_path(spark)
        create_small_df(
            spark, list(zip(batch, results, strict=True)), _RESULTS_SCHEMA
        ).write.mode("append").parquet(staging_dir)
    return (
        spark.read.schema(_RESULTS_SCHEMA).parquet(staging_dir)
        if staging_dir
        else create_small_df(spark, [], _RESULTS_SCHEMA)
    )


def _execute_statement(
    view: GuardedView, statement: str, shown_rows: int, timeout_seconds: float | None
) -> dict:
    try:
        with time_limit(view.session, timeout_seconds):
            result_df = view.run(statement)
            preview_rows, n_rows = _collect_preview_and_count(result_df, shown_rows)
    except Exception as error:
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        return {"error": message.strip().partition("\n")[0] or type(error).__name__}
    cells = [
        (
            (row_no, column_no, None, cell)
            if isinstance(cell, float)
            else (row_no, column_no, cell, None)
        )
        for row_no, row in enumerate(preview_rows, start=1)
        for column_no, cell in enumerate(row, start=1)
    ]
    return {"n_rows": n_rows, "columns": result_df.columns, "cells": cells}


def _collect_preview_and_count(
    result_df: DataFrame, shown_rows: int
) -> tuple[list[tuple], int]:
    """Return the first `shown_rows` rows and the exact row count, executing the query only once."""
    result_df = result_df.toDF(
        *(f"column_{position}" for position in range(len(result_df.columns)))
    )
    cast_columns = [
        F.col(field.name).cast(
            "double" if isinstance(field.dataType, NumericType) else "string"
        )
        for field in result_df.schema
    ]
    # The hash forces Spark to evaluate every cell, so an error beyond the preview rows still fails the statement.
    metrics = F.count("*").alias("n_rows"), F.max(F.xxhash64(*cast_columns)).alias(
        "digest"
    )
    if not shown_rows:
        return [], result_df.agg(*metrics).first().n_rows
    observation = Observation()
    indexed_df = result_df.withColumn("place", F.monotonically_increasing_id()).observe(
        observation, *metrics
    )
    preview_rows = [
        tuple(row)
        for row in indexed_df.orderBy("place")
        .select(*cast_columns)
        .limit(shown_rows)
        .collect()
    ]
    return preview_rows, (
        observation.get["n_rows"]
        if len(preview_rows) == shown_rows
        else len(preview_rows)
    )
