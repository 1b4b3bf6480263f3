import os

import pytest

from shelfwise.operators.gap_confidence import gap_confidence
from shelfwise.sources import tables
from tests.compare import diff


def test_no_runs_give_the_overall_row(spark, sf0001):
    row = gap_confidence(tables.run_summaries(spark, sf0001).where("false")).collect()
    assert len(row) == 1 and (row[0].client_group, row[0].n_federated, row[0].differs) == (None, 0, None)
