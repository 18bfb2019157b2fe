"""Links among many copies whose similarities lie around the threshold, against all pairs."""

import random
from itertools import combinations

from ohlcflow.llm.links import bucket_components


def test_no_link_is_lost_among_edited_copies_in_one_bucket(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(63) for _ in range(140)]
    sets = [set(base)]
    for k in range(150):
        changed = set(rng.sample(range(140), 14 + k % 14))
        # some edits are shared, so that copies link with one another and not with the original
        sets.append({rng.choice([i, rng.getrandbits(63)]) if i in changed else x for i, x in enumerate(base)})
    sets += [{rng.getrandbits(63) for _ in range(5)}, {7}]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    nodes = spark.createDataFrame([(k, bytearray(), sorted(s)) for k, s in enumerate(sets)],
                                  "node long, signature binary, shingles array<long>")
    members = spark.createDataFrame([(bucket, k) for k in range(len(sets)) for bucket in (1, 2)], "bucket long, node long")
    found = {row.node: row.component for row in bucket_components(members, nodes).collect()}
    assert [found.get(k, k) for k in range(len(sets))] == group
    assert 2 < len(set(group)) < len(sets)
