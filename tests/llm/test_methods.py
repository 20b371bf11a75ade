"""The corpus operators' methods against slow versions that follow their definitions."""

import itertools
import math
from collections import Counter

import numpy as np

from landfall.llm.embedding_duplicates import embedding_duplicates
from landfall.llm.language import LEAST_COUNT, ORDER, ByteTrees
from landfall.llm.mixing import FALLING, LEVEL, RISING, mix, training_order
from landfall.llm.nearest import best_of_shard, directions, nearest
from landfall.llm.quality import LineField, sigmoid


def test_documents_come_when_their_schedule_asks_for_them(spark):
    rows = [(i, " ".join(["word"] * (1 + i % 17)), f"s{i % 3}") for i in range(240)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mix(df).collect()
    total, steps = sum({r.source: r.target for r in plan}.values()), 20_000
    for source, ((_, first), (_, last)) in zip(("s0", "s1", "s2"), (RISING, LEVEL, FALLING)):
        queue = sorted((position, r.size) for r in plan if r.source == source for position in r.positions)
        target = next(r.target for r in plan if r.source == source)
        asked, step, place = 0.0, 0, 0
        for position, size in queue:
            while asked < place and step < steps:
                asked += target * (first + (last - first) * (step + 0.5) / steps) / steps
                step += 1
            assert abs(position - total * step / steps) <= 2 * total / steps
            place += size
    expected = sorted((position, r.doc_id) for r in plan for position in r.positions)
    places = {}
    for position, doc_id in expected:
        places.setdefault(doc_id, []).append(position)
    order = [places[r.doc_id].pop(0) for r in training_order(df).collect()]
    assert order == [position for position, _ in expected]


def test_marginals_of_lines_equal_those_of_all_labellings():
    random, counts = np.random.default_rng(3), np.array([4, 1, 6])
    field = LineField(2)
    field.weights, field.moves = random.normal(size=7), random.normal(size=(2, 2))
    x = field.around(random.normal(size=(11, 2)), counts)
    found, moved = field.marginals(x, counts)
    good, expected, moves = sigmoid(x @ field.weights), [], np.zeros((2, 2))
    for lines in np.split(good, np.cumsum(counts)[:-1]):
        weights = {}
        for labels in itertools.product((0, 1), repeat=len(lines)):
            pairs = list(zip(labels, labels[1:]))
            weights[labels] = math.prod(p if label else 1 - p for p, label in zip(lines, labels)) * math.exp(sum(field.moves[pair] for pair in pairs))
        total = sum(weights.values())
        expected += [sum(w for labels, w in weights.items() if labels[i]) / total for i in range(len(lines))]
        for labels, weight in weights.items():
            for pair in zip(labels, labels[1:]):
                moves[pair] += weight / total
    assert np.allclose(found, expected) and np.allclose(moved, moves)


def test_code_lengths_equal_a_slow_coder():
    texts = {"aa": ["the cat sat on the mat and the rat " * 6, "that hat"], "bb": ["der hut und die katze und der hund " * 6]}
    trees = ByteTrees(texts)
    data = {lang: "\n".join(own).lower().encode() for lang, own in texts.items()}
    symbols = len(set(b"".join(data.values()))) + 1
    follow = {lang: {} for lang in data}
    for lang, own in data.items():
        for order in range(ORDER + 1):
            for i in range(order, len(own)):
                follow[lang].setdefault(own[i - order : i], Counter())[own[i]] += 1

    def cost(lang, context, byte):
        shorter = (lambda: cost(lang, context[1:], byte)) if context else (lambda: math.log(symbols))
        if context and max(sum(f.get(context, Counter()).values()) for f in follow.values()) < LEAST_COUNT:
            return shorter()
        own = follow[lang].get(context, Counter())
        whole = sum(own.values()) + len(own)
        if own[byte]:
            return math.log(whole / own[byte])
        return shorter() + (math.log(whole / len(own)) if own else 0)

    for text in ("the hat", "und Zebra é", "", "x\ny"):
        coded = b"\n" * ORDER + text.lower().encode()
        expected = [sum(cost(lang, coded[i - ORDER : i], coded[i]) for i in range(ORDER, len(coded))) for lang in trees.languages]
        assert np.allclose(trees.lengths(text), expected, rtol=1e-5, atol=1e-5)


def test_index_finds_neighbours_of_even_and_uneven_lengths():
    random = np.random.default_rng(4)
    even = random.normal(size=(8_000, 32))
    even /= np.linalg.norm(even, axis=1, keepdims=True)
    for vectors in (even, even * np.exp(random.normal(size=(8_000, 1)))):
        ids = random.permutation(8_000)
        found, products = best_of_shard(ids, vectors, ids[:200], vectors[:200], directions(32, vectors[:5_000]), 20)
        scores = vectors[:200] @ vectors.T
        scores[np.arange(200), np.arange(200)] = -np.inf
        best = {(ids[i], ids[j]) for i in range(200) for j in np.argsort(-scores[i])[:20]}
        assert len(found) == 4_000 and len(best & set(zip(found["query_id"], found["vec_id"]))) >= 0.95 * 4_000
        assert products < 0.3 * 200 * 8_000


def test_equal_scores_go_to_smaller_ids(spark):
    rows = [(i, [1.0, float(i % 2)]) for i in range(60)] + [(60, [5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(df.where("vec_id in (1, 60)"), df, k=3).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 3, 2.0), (1, 2, 5, 2.0), (1, 3, 7, 2.0)]


def test_equal_vectors_are_linked_by_their_number(spark):
    rows = [(i, [1.0, 0.0] if i % 3 else [1.0, 0.1], 1) for i in range(30_000)]
    rows += [(30_000, [0.0, 1.0], 1), (30_001, [0.0, 1.0], 1), (30_001, [0.0, 1.0], 2), (None, [0.0, 1.0], 1), (30_002, [-1.0, 0.0], 1)]
    found = embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    many = [r for r in found if r.vec_id is not None and r.vec_id < 30_000]
    assert len(found) == len(rows) and {(r.n_links, r.component_id) for r in many} == {(29_999, 0)}
    rest = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in found if r.vec_id is None or r.vec_id >= 30_000)
    assert rest == [(0, 2, 30_000, False), (30_000, 2, 30_000, True), (30_001, 0, 30_001, True), (30_001, 2, 30_000, False), (30_002, 0, 30_002, True)]
