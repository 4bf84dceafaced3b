import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.support import run_sql, sample_dir, settings
from tillstar.operators import graphs
from tillstar.plans.products.journeys import product_journey_rank
from tillstar.statements import load_statement


def exact_page_rank(nodes, weights):
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    restart = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, restart))
    )


def test_connected_components_on_long_chain_and_hub(spark):
    chain = random.Random(2).sample(range(1000), 200)
    edges = [*pairwise(chain), *[(2050, n) for n in range(2000, 2100)], (5000, 5000)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        labels_df = graphs.connected_components(
            spark.createDataFrame(edges, "a long, b long")
        )
    expected = [(node, min(chain)) for node in chain if node != min(chain)]
    expected += [(node, 2000) for node in range(2001, 2100)]
    assert sorted(labels_df.collect()) == sorted(expected)


def test_page_rank_handles_sharded_hub_rank_sink_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_SMALLEST_SHARD", 4)
    weights = {(0, n): n for n in range(1, 20)} | {
        (1, 0): 1,
        (2, 3): 1,
        (3, 2): 5,
        (30, 30): 0,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = graphs.page_rank(
        spark.createDataFrame(rows, "source int, target int, weight long")
    )
    expected = exact_page_rank([*range(20), 30], weights)
    assert {row.node: row.score for row in ranks_df.collect()} == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_journey_rank_matches_exact_page_rank(spark, awkward_dir, dataset):
    data_dir = awkward_dir if dataset == "awkward" else sample_dir("sf0.001")
    _, purchases = run_sql(
        f"""SELECT * FROM (SELECT DISTINCT user_id, order_date, order_id, product_id
            FROM ({load_statement("enrich_sales")})) WHERE COLUMNS(*) IS NOT NULL ORDER BY ALL""",
        data_dir,
    )
    weights = Counter(
        (a[3], b[3]) for a, b in pairwise(purchases) if a[0] == b[0] and a[3] != b[3]
    )
    expected = exact_page_rank(list({row[3] for row in purchases}), weights)
    ranks = product_journey_rank(spark, data_dir).collect()
    assert {row.product_id: row.score for row in ranks} == pytest.approx(
        expected, rel=1e-3
    )
    assert sum(row.score for row in ranks) == pytest.approx(1)
    in_weights = Counter(target for _, target in weights.elements())
    assert all(row.in_weight == in_weights[row.product_id] for row in ranks)
