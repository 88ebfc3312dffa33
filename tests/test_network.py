"""Graph jobs against brute-force computations in plain Python on small inputs."""

from collections import Counter

import numpy as np
import pytest

from aeroframe.operators.graph import connected_components, hop_distances, weighted_pagerank
from aeroframe.plans import inputs


def test_hop_distance_of_a_missing_hub_is_empty(spark):
    edges = spark.createDataFrame([("A", "B", 1.0)], "src string, dst string, w double")
    assert hop_distances(edges, "AMS").count() == 0


def test_components_of_a_long_chain(spark):
    # A path a0 - a1 - ... - a29 needs the label-jumping step to finish quickly.
    ids = [f"a{i:02d}" for i in range(30)]
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    edges = spark.createDataFrame(list(zip(ids[:-1], ids[1:])), "src string, dst string")
    labels = {r.id: r.label for r in connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {"a00"}


def _events(spark, records):
    """Envelopes of made-up records: (locator, [uci...], [(status, origin, dest, dep, arr)...]), numbered by record."""
    rows, envelopes = [], Counter()
    for locator, ucis, flights in records:
        envelopes[locator] += 1
        rows.append(
            (
                "2019-01-01T00:00:00.000Z",
                (
                    (
                        (
                            locator,
                            str(envelopes[locator]),
                            "TravelRecordCreated",
                            None,
                            [(None, None, None, "ADT", str(i), u, None) for i, u in enumerate(ucis)],
                            [(None, None, s, None, None, (a, d, o, t, "KL", "KL")) for s, o, t, d, a in flights],
                        ),
                    ),
                ),
            )
        )
    from aeroframe import schemas

    return spark.createDataFrame(rows, schemas.BOOKING_EVENT)


def test_one_component_with_half_of_all_nodes(spark):
    """A hub with many edges, a long chain and single nodes; no join deals out rows by the hub's label."""
    n = 4000
    edges = [(7, i) for i in range(n)] + [(i, i + 1) for i in range(n, n + 60)] + [(n + 100, n + 101)]
    nodes = spark.range(2 * n)
    found = {r.id: r.label for r in connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()}
    expected = {i: 0 if i < n else n if i <= n + 60 else n + 100 if i == n + 101 else i for i in range(2 * n)}
    assert found == expected
