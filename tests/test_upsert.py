"""Partials of record state merge to the same state in whatever order and however often they are added."""

import os

from aeroframe.operators.state import ENVELOPE_SCHEMA, state_from_partials
from aeroframe.operators.upsert import add_partials


def test_higher_envelope_gives_the_state_and_late_lower_ones_still_count(spark, scratch_dir):
    path = os.path.join(scratch_dir, "envelopes")

    def add(*rows):
        add_partials(spark.createDataFrame([(r, e, n, 1, 1, None, None, True) for r, e, n in rows], ENVELOPE_SCHEMA), path)
        state = state_from_partials(spark.read.parquet(path))
        return {r.record_locator: (r.latest_envelope, r.passengers, r.envelopes) for r in state.collect()}

    assert add(("A", 5, 1), ("B", 2, 1)) == {"A": (5, 1, 1), "B": (2, 1, 1)}
    late = [("A", 3, 9), ("B", 7, 9), ("C", 1, 9)]
    expected = {"A": (5, 1, 2), "B": (7, 9, 2), "C": (1, 9, 1)}
    assert add(*late) == expected
    assert add(*late) == expected
    assert spark.read.parquet(path).count() == 5
