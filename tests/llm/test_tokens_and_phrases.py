"""Token counts, token alignment and phrases against plain recomputations on small made-up texts."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from licita.llm import alignment, bpe, keyed_sums, phrases, queries, token_counts, transducer
from tests.llm.rows import ODD_TEXTS, documents, sentence

# Made up for the tests: special strings, blanks of several kinds and repeated texts.
TEXTS = [
    *ODD_TEXTS, "a<|endoftext|> b", "<s> </s> <0x41> ▁x", "it's  'RE 12½ 　x\x85y", "\x00 tab\tend ",
    "same text, twice.", "same text, twice.", *[sentence(i, 40) for i in range(8)],
]


def byte_config() -> str:
    return bpe.tokenizer_json(queries.BYTE_TOKENIZER)


def with_repeats(spark, texts):
    """The texts with an extra column that operators name one of their own, and one row repeated."""
    rows = documents(spark, texts, row="x", key="y", part="z")
    return rows.unionByName(rows.where("doc_id = 3"))


def test_token_counts_equal_the_library(spark, monkeypatch):
    library = Tokenizer.from_str(byte_config())
    want = [
        (i + 1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
        for i, t in enumerate(TEXTS)
    ]
    got = token_counts.count_tokens(with_repeats(spark, TEXTS), byte_config()).collect()
    assert sorted(map(tuple, got)) == sorted([*want, want[2]])


def test_rare_keys_add_up_like_common_ones(spark):
    rows = spark.createDataFrame(
        [(1, [("a", 2), ("b", 1)]), (2, [("a", 1), ("c", 5)]), (3, [])],
        "row bigint, entries array<struct<key: string, times: int>>",
    )
    table = spark.createDataFrame([("a", 8, 10), ("b", 1, 3), ("c", 2, 1)], "key string, weight int, v int")
    for keys in (0, 1, 2, 10):
        sums = keyed_sums.sums_per_row(rows, table, "weight", ["v"], keys)
        assert sorted(map(tuple, sums.collect())) == [(1, 23), (2, 15)]


def plain_alignment(a, b, text):
    """Groups and links of one text as the libraries encode it whole, from all pairs of its tokens."""
    whole = a.tokenizer.encode(" " + text, add_special_tokens=False).ids
    ids = (whole, b.model.encode(text)) if text else ([], [])
    spans = []
    for side, found in zip((a, b), ids):
        ends = [sum(len(side.bytes[j]) for j in found[: i + 1]) for i in range(len(found))]
        spans.append(list(zip([0, *ends], ends, found)))
        if b"".join(side.bytes[i] for i in found) != (" " + text).encode():
            return [], [], [], []
    groups, last = [], 0
    for end in sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]}):
        sides = [",".join(str(i) for _, stop, i in side if last < stop <= end) for side in spans]
        groups.append("|".join(sides))
        last = end
    links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
    return *ids, groups, links


def test_alignment_equals_all_pairs_of_tokens(spark):
    texts = [t if t is None or len(t) < 2000 else t[:900] for t in TEXTS]
    model = alignment.model_file(queries.PIECE_TOKENIZER)
    a, b = alignment.ByteLevelTokens(byte_config()), alignment.PieceTokens(model)
    plain = [plain_alignment(a, b, t or "") for t in texts]
    plain.append(plain[2])
    links = Counter(link for *_, found in plain for link in found)
    most = defaultdict(int)
    for (_, j), n in links.items():
        most[j] = max(most[j], n)
    want = [
        (i, len(x), len(y), len(groups), len(found), ";".join(groups),
         sum(links[link] == most[link[1]] for link in found), sum(links[link] for link in found))
        for i, (x, y, groups, found) in zip([*range(1, len(texts) + 1), 3], plain)
    ]
    aligned = alignment.align_tokens(with_repeats(spark, texts), byte_config(), model)
    got = alignment.link_agreement(aligned, b.size).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert sum(n == 0 for _, n, *_ in want) == 3  # null, empty, and a sign that one side reads as a space


def test_a_long_text_without_shared_ends_is_one_group():
    import numpy as np

    a, b = np.array([*range(2, 4001, 2), 5001]), np.array([*range(3, 4001, 4), 5001])
    assert alignment.group_ends(a, b, np.array([0]), np.array([len(a)])).tolist() == [len(a) - 1]


def plain_phrases(rows, least, within, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                spans = [" ".join(found[i : i + size]) for i in range(len(found) - size + 1)]
                counts[lang or "und"].update(spans)
    out = []
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if " " in p and a >= least}
        scored = []
        for phrase, a in found.items():
            longer = [m for p, m in found.items() if p != phrase and f" {phrase} " in f" {p} "]
            if any(100 * m >= within * a for m in longer):
                continue
            parts = phrase.split(" ")
            cuts = [(n[" ".join(parts[:k])], n[" ".join(parts[k:])]) for k in range(1, len(parts))]
            score, k = min((1_000_000 * a * a // (x * y), i) for i, (x, y) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), *cuts[k]))
        for rank, (s, a, phrase, x, y) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, x, y, words[lang], -s))
    return sorted(out)


@pytest.mark.parametrize("range_bytes", [1 << 30, 600])
def test_phrases_equal_plain_counts(spark, monkeypatch, range_bytes):
    """Also with many ranges, where a word's sequences lie in several of them."""
    monkeypatch.setattr(phrases, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(phrases, "BORDER_SAMPLE", 1.0)
    monkeypatch.setattr(phrases, "BORDER_STEP", 3)
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 200)
    texts = [*TEXTS, *[sentence(i % 5, 60).replace(" an", ". An") for i in range(12)], "a b c a b c " * 30]
    docs = with_repeats(spark, texts).selectExpr("*", "if(doc_id % 3 = 0, null, lang) AS spoken")
    docs = docs.drop("lang").withColumnRenamed("spoken", "lang")
    want = plain_phrases([(r.lang, r.text) for r in docs.collect()], least=3, within=50, top=40)
    got = phrases.top_phrases(docs, least=3, within=50, top=40).collect()
    assert sorted(map(tuple, got)) == want and len(want) > 40


def test_automata_add_up_and_find_sequences():
    import numpy as np

    one = transducer.CountTransducer.of(
        [b"", b"a", b"b"], np.array([[1, 1, 1, 2], [2, 2, 2, 0], [1, 1, 2, 0]]), np.array([1, 2, 4, 5])
    )
    two = transducer.CountTransducer.of([b"", b"b", b"c"], np.array([[1], [2], [0]]), np.array([7]))
    both = transducer.union([one, two])
    words, counts = both.prefix_counts(1)
    assert words.tolist() == [[1, 2]] and counts.tolist() == [7, 12]
    asked = np.array([[1, 1, 2, 3], [2, 2, 3, 0], [1, 3, 0, 0]])
    assert both.lookup(asked).tolist() == [3, 0, 7, 0]


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, ["x"]).where("doc_id = 0")
    model = alignment.model_file(queries.PIECE_TOKENIZER)
    aligned = alignment.align_tokens(none, byte_config(), model)
    assert token_counts.count_tokens(none, byte_config()).count() == 0
    assert alignment.link_agreement(aligned, 32_000).count() == 0
    assert phrases.top_phrases(none).count() == 0


def test_queries_return_every_document(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    library = Tokenizer.from_str(byte_config())
    counted = {r.doc_id: r for r in queries.document_token_counts(spark, small_dir).collect()}
    for doc in docs:
        n = len(library.encode(doc.text or "", add_special_tokens=False).ids)
        assert (counted[doc.doc_id].n_tokens, counted[doc.doc_id].over_limit) == (n, n > 1024)
    a = alignment.ByteLevelTokens(byte_config())
    b = alignment.PieceTokens(alignment.model_file(queries.PIECE_TOKENIZER))
    aligned = {r.doc_id: r for r in queries.aligned_tokens(spark, small_dir).collect()}
    assert aligned.keys() == counted.keys() == {d.doc_id for d in docs}
    for doc in sorted(docs, key=lambda d: len(d.text or ""))[:40]:
        x, y, groups, links = plain_alignment(a, b, doc.text or "")
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        row = aligned[doc.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(x), len(y), len(groups), len(links))
        assert row.groups_sha256 == digest
