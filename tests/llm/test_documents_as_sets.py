"""Repeated lines, manifests and filter audits against slow versions, on small rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from landfall.llm import filter_audit as audit_module
from landfall.llm.filter_audit import TextTrie, filter_audit, text_failures
from landfall.llm.line_runs import LineRuns, drop_common_lines, line_digests, line_hashes
from landfall.llm.merkle import fold, merkle_manifest, tamper_report
from landfall.plans.storage import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `path` string, rank int"
LINES = ["All rights reserved by the mill.", "  ALL rights reserved by the mill.\t", "a short one", "The river runs past old mills, É.", "the river runs past old mills, é.", "", "x" * 40]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: shared lines, copies, null and empty texts, one very long line, repeated rows and ids."""
    random = np.random.default_rng(3)
    texts = ["\n".join(random.choice(LINES, random.integers(1, 9))) for _ in range(40)]
    texts += [None, "", "\n\n", " \n", "word " * 300, "y" * 200_000, "A$ " * 250, " ".join(map(str, range(400)))]
    langs = ["en", "de", None, ""]
    rows = [(i, t, langs[i % 4], None if i % 7 == 0 else f"s{i % 3}", i, "own", i) for i, t in enumerate(texts + texts[:20])]
    rows += [rows[3], (None, texts[0], None, "s1", None, None, None), (None, texts[1], "en", "é", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_common_lines_stay_in_the_largest_document(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    keys = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r")) for line in (text or "").split("\n")]
    holders = defaultdict(set)
    for doc_id, text in rows:
        for key in keys(text):
            holders[key].add(doc_id)
    expected = Counter()
    for doc_id, text in rows:
        own = (text or "").split("\n")
        kept = [
            line for line, key in zip(own, keys(text))
            if len(key) < 20 or len(holders[key]) < 3 or doc_id == max((i for i in holders[key] if i is not None), default=doc_id)
        ]
        expected[doc_id, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    assert Counter(map(tuple, line_digests(docs).collect())) == expected
    assert Counter(map(tuple, line_digests(docs, batches=1).collect())) == expected
    assert drop_common_lines(docs).where("text is null").count() == 1


def test_runs_are_merged_and_found_again(spark):
    folder = work_dir(spark, "runs")
    for batch in range(5, 0, -1):
        lines = spark.createDataFrame([(10 * batch + i, f"{line}".encode()) for i in range(2) for line in ("all", batch)], "doc_id long, line binary")
        runs = LineRuns(spark, folder, fanout=2)
        runs.add(lines)
        assert all(len(level) < 2 for level in runs.levels)
    found = {bytes(r.line): (r.documents, r.keeper) for r in LineRuns(spark, folder).merged().collect()}
    assert found.pop(b"all")[0] >= 3 and found == {str(b).encode(): (2, 10 * b + 1) for b in range(1, 6)}
    assert len(set(line_hashes("a line of some length\n A LINE of some length", 20))) == 1


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def slow_tree(leaves):
    """The root, and for each leaf its siblings level by level."""
    paths, groups = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 16, len(leaves))) for i in range(0, len(leaves), 16)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    paths[leaf].append("".join(leaves[k] for k in run if k != i))
        groups = [[leaf for i in run for leaf in groups[i]] for run in runs]
        leaves = [sha(*[leaves[i] for i in run]) for run in runs]
    return leaves[0], paths


def slow_manifest(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append((r.doc_id is not None, r.doc_id or 0, sha(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, r.text))), r.text))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: slow_tree([leaf for *_, leaf, _ in sorted(sources[s], key=lambda x: x[:3])]) for s in order}
    root, tops = slow_tree([trees[s][0] for s in order])
    return Counter(
        (doc_id if known else None, leaf, trees[s][0], root, sha(*path, *top),
         not (known and zlib.crc32(str(doc_id).encode()) % 5 == 0 and re.search("[A-Z]", text or "")))
        for s, top in zip(order, tops)
        for (known, doc_id, leaf, text), path in zip(sorted(sources[s], key=lambda x: x[:3]), trees[s][1])
    )


def found_manifest(df):
    rows = tamper_report(df).collect()
    assert all(r.verified == (r.folded_root == r.root) for r in rows)
    return Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in rows)


def test_manifest_matches_a_slow_tree(spark, docs):
    assert found_manifest(docs) == slow_manifest(docs.collect())
    assert found_manifest(docs.where("doc_id = 5")) == slow_manifest(docs.where("doc_id = 5").collect())
    # One tree of more than one block, one that fills a block, and many of one leaf.
    source = "case when id < 5000 then 'big' when id < 9096 then 'full' else concat('own', id) end"
    many = spark.range(9200).selectExpr("id as doc_id", "concat('Text ', id) as text", "'en' as lang", f"{source} as source", "id as n_chars")
    assert found_manifest(many) == slow_manifest(many.collect())


def test_proofs_fold_to_the_root(docs):
    found = merkle_manifest(docs, columns=["text", "rank"], tree="lang", order="rank")
    assert found.columns == ["rank", "lang", "leaf", "subroot", "root", "proof"] and found.count() == docs.count()
    assert found.where(fold(found["leaf"], found["proof"]) != found["root"]).isEmpty()


def slow_audit(rows, quality, toxic):
    first = {}
    for r in rows:
        if r.doc_id is not None:
            first[r.text or ""] = min(r.doc_id, first.get(r.text or "", r.doc_id))
    marked = []
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search("[#$%&*|]", text)), r.doc_id is not None and first[text] < r.doc_id,
        )
        marked.append((r.lang or "", {f for f, t in zip("ABCDE", tests) if t}, quality.get(r.doc_id) == 1, toxic.get(r.doc_id) == 1))
    out, every = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for lang in {m[0] for m in marked}:
            for step, own in enumerate(order):
                there = [m for m in marked if m[0] == lang and not m[1] & set(order[:step])]
                gone = [m for m in there if own in m[1]]
                out[lang, order, step + 1] = (
                    len(there) - len(gone), len(gone), sum(own in m[1] for m in marked if m[0] == lang) - len(gone),
                    sum(m[1] == {own} for m in marked if m[0] == lang), sum(m[2] for m in gone), sum(m[3] for m in gone),
                )
                every[lang, own] += len(gone)
    return {k: (*v, every[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("part_bytes", [None, 3000])
def test_audit_matches_all_orders_tried_out(spark, docs, monkeypatch, part_bytes):
    if part_bytes:
        monkeypatch.setattr(audit_module, "PART_BYTES", part_bytes)
        monkeypatch.setattr(audit_module, "CHUNK_BYTES", 500)
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)] + [(4, 0, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    quality, toxic = {i: i % 2 for i in range(0, 60, 2)}, {i: int(i % 3 == 0) for i in range(0, 60, 2)}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit(docs, labels).collect()}
    assert found == slow_audit(docs.collect(), quality, toxic)


def test_trie_holds_the_smallest_id_of_each_text():
    random = np.random.default_rng(4)
    texts = [bytes(random.choice([97, 98, 200], random.integers(0, 9)).tolist()) for _ in range(2000)]
    trie, least = TextTrie(), {}
    ends = [trie.insert(text, i) for i, text in zip(random.permutation(2000).tolist(), texts)]
    ids = np.random.default_rng(4)
    for text, end in zip(texts, ends):
        least.setdefault(text, end)
        assert least[text] is end
    assert len({id(end) for end in ends}) == len(set(texts))


def test_tables_without_rows(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [f(none).count() for f in (line_digests, tamper_report, text_failures)] == [0, 0, 0]
    assert filter_audit(none, labels).count() == 0
