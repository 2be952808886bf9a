from __future__ import annotations

import pytest

from paycohort.llm import links


@pytest.fixture
def compared_rows(monkeypatch) -> list[int]:
    """Record the number of rows assigned to comparison cells by each join in the test."""
    row_counts, build_cells = [], links._cells

    def build_and_count_cells(*args):
        cells_df = build_cells(*args)
        row_counts.append(cells_df.count())
        return cells_df

    monkeypatch.setattr(links, "_cells", build_and_count_cells)
    return row_counts
