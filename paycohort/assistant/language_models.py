"""The assistant's language model interface, two implementations, and UDFs that call a model on the executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from paycohort.assistant.view import VIEW_NAME, VIEW_COLUMNS
from paycohort.schema import PAYMENTS_SCHEMA

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CONCURRENT_CALLS = 8

_COLUMN_LINES = [
    f"- {name} ({PAYMENTS_SCHEMA[source].dataType.simpleString()}): {description}"
    for name, source, description in VIEW_COLUMNS
]


class LanguageModel(Protocol):
    """A model that is pickled to the executors. Both methods receive the question row and must be thread-safe."""

    def write_sql(self, question: Row, error: str | None) -> str | None:
        """Return a response containing a SELECT. `error` is the error from the previous attempt, if any."""

    def narrate(
        self, question: Row, columns: Sequence[str], rows: Sequence[tuple]
    ) -> str:
        """Return a natural-language answer based on the first rows of the result."""


@dataclass(frozen=True)
class PromptedModel:
    """Adapter for any text model, given as a function from a prompt to its completion."""

    complete: Callable[[str], str]

    def write_sql(self, question: Row, error: str | None) -> str:
        lines = [
            f"The table {VIEW_NAME} has one row per payment from a manufacturer to a healthcare professional:",
            *_COLUMN_LINES,
            f"Reply with one Spark SQL statement and nothing else. It must start with SELECT and read only {VIEW_NAME}.",
            "If the answer is a list, order it, limit it to 20 rows and include the figure it is ordered by.",
            f"Question: {question.question}",
        ]
        if error is not None:
            lines.append(
                f"Your last statement failed, so write a corrected one. The error was: {error}"
            )
        return self.complete("\n".join(lines))

    def narrate(
        self, question: Row, columns: Sequence[str], rows: Sequence[tuple]
    ) -> str:
        lines = [
            "Answer a business colleague in three sentences at most, in their language, using only the table below.",
            f"Question: {question.question}",
            *(" | ".join(map(_format_cell, row)) for row in [columns, *rows]),
        ]
        return self.complete("\n".join(lines)).strip()


class RecordedModel:
    """Replays the `first_reply` and `retry_reply` logged with each question, and formats results as plain text."""

    def write_sql(self, question: Row, error: str | None) -> str | None:
        return question.first_reply if error is None else question.retry_reply

    def narrate(
        self, question: Row, columns: Sequence[str], rows: Sequence[tuple]
    ) -> str:
        formatted_rows = [
            ", ".join(
                f"{name} is {_format_cell(cell)}"
                for name, cell in zip(columns, row, strict=True)
            )
            for row in rows
        ]
        return (
            "; ".join(formatted_rows) + "."
            if formatted_rows
            else "No payment matches this question."
        )


def generate_sql(model: LanguageModel, question_col: str, error_col: str) -> Column:
    """Generate SQL for the struct column `question_col`. Return a struct with the response `text` or the call's `failure`."""
    return _apply_model_udf(
        lambda question, last_error: model.write_sql(Row(**question), last_error),
        question_col,
        error_col,
    )


def narrate_result(
    model: LanguageModel, question_col: str, columns_col: str, cells_col: str
) -> Column:
    """Summarise a result from its column names and row-major cells. Return the same struct as `generate_sql`."""

    def narrate_cells(
        question: dict, column_names: list[str], cells: list[dict]
    ) -> str:
        values = [
            cell["text_value"] if cell["number_value"] is None else cell["number_value"]
            for cell in cells
        ]
        rows = [
            tuple(values[start : start + len(column_names)])
            for start in range(0, len(values), len(column_names))
        ]
        return model.narrate(Row(**question), column_names, rows)

    return _apply_model_udf(narrate_cells, question_col, columns_col, cells_col)


def _apply_model_udf(model_fn: Callable[..., str | None], *columns: str) -> Column:
    def try_call(arguments: dict) -> tuple[str | None, str | None]:
        try:
            return pa.scalar(model_fn(*arguments.values()), pa.string()).as_py(), None
        except Exception as error:
            return None, f"the language model failed: {error!r}"

    @F.arrow_udf("text string, failure string")
    def call_model(rows: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
            responses = list(pool.map(try_call, rows.to_pylist()))
        return pa.array(
            responses, pa.struct({"text": pa.string(), "failure": pa.string()})
        )

    return call_model.asNondeterministic()(F.struct(*columns))


def _format_cell(cell: object) -> str:
    if isinstance(cell, float):
        return f"{cell:.12g}"
    return "unknown" if cell is None else str(cell)
