import itertools
import random

from goalcast.operators.components import connected_components
from goalcast.sources.tables import create_small_df


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*itertools.pairwise(chain), *[(200, leaf) for leaf in range(100, 150)]]
    components = connected_components(
        create_small_df(spark, edges, "node long, other long")
    ).collect()
    assert sorted(components) == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 150), 200]
    ]
