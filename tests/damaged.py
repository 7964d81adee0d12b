"""A synthetic forest with one kind of defect per tree, and its expected probabilities when its only feature is 0.

Class labels are unique to each tree, so every vote can be traced to the tree that cast it.
"""


def make_leaf(pop, *extra_entries):
    return None, None, None, None, [{"pop": pop, "prob": 1.0}, *extra_entries]


def inner(feature, threshold, left, right):
    return feature, threshold, left, right, None


# Each tree maps node IDs to nodes. The roots are node 71 and all IDs ending in 0.
TREES = [
    {
        10: inner(0, 1.0, 11, 12),
        11: make_leaf("sound left"),
        12: make_leaf("sound right"),
    },
    {21: make_leaf("rootless")},
    {
        30: inner(0, None, 31, 32),
        31: make_leaf("no threshold left"),
        32: make_leaf("no threshold right"),
    },
    {40: inner(None, None, None, 42), 42: make_leaf("no test right")},
    {50: inner(None, 1.0, 51, 51), 51: make_leaf("no feature")},
    {60: inner(9, 1.0, 61, 61), 61: make_leaf("unlisted feature")},
    {70: make_leaf("first root"), 71: make_leaf("second root")},
    {80: inner(0, 1.0, 12, 12)},
    {90: inner(0, 1.0, None, 91), 91: make_leaf("no left child")},
    {100: inner(0, 1.0, 101, 9999), 101: make_leaf("no right child")},
    {
        110: make_leaf(
            "whole share",
            {"pop": "null share", "prob": None},
            {"pop": None, "prob": 0.5},
        )
    },
    {120: inner(0, 1.0, 120, 121), 121: make_leaf("beside a loop")},
    {
        130 + offset: inner(0, 1.0, 131 + offset if offset < 8 else 132, None)
        for offset in range(9)
    },
    {140: inner(0, 1.0, 141, 141), 141: inner(None, None, None, None)},
]
NODES = [
    (node_id, tree_no, node_id % 10 == 0 or node_id == 71, *node)
    for tree_no, tree in enumerate(TREES)
    for node_id, node in tree.items()
]
_REACHED_CLASSES = {
    "sound left",
    "no threshold right",
    "no test right",
    "first root",
    "no right child",
    "whole share",
}
_CLASSES = {entry["pop"] for node in NODES for entry in node[-1] or []} - {None}
EXPECTED_PROBABILITIES = {
    pop: (pop in _REACHED_CLASSES) / len(TREES) for pop in _CLASSES
}
