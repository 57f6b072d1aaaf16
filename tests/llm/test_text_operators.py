"""Text operators on small made-up rows, held against plain Python."""

import os
import re
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridsettle.llm import chat, components, language, line_quality, mixing, neighbours, packing, secret_scan, sharding, simhash, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def lines(seed: int, n: int) -> str:
    """Made-up prose: `n` random words in short lines."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 8))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 9]) for i in range(0, n, 9))


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows: nulls, empty and long texts, copies, repeated rows and ids, and a column named like results."""
    texts = [None, "", "  \n\t ", "one", "a b", "é ñ ß\u2003x", "x" * 5000, lines(1, 6000), *[lines(i, 60) for i in range(40)], *[lines(3, 60)] * 6]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", 1, "?") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], rows[9], (None, "no id here", "en", "s1", 1, "?"), (5, "same id", "en", "s1", 1, "?")], DOCUMENTS).cache()


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def test_packing_keeps_every_token_in_its_place(documents, tokenizer_json):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    size = 256
    named = ["<|endoftext|>", "a  <|endoftext|> b\n<|endoftext|><|endoftext|>\n\n c <|endoftext"]  # made up: an added token's name in texts
    documents = documents.unionByName(documents.sparkSession.createDataFrame([(700 + i, t, None, None, 1, "?") for i, t in enumerate(named)], DOCUMENTS))
    rows = packing.pack(documents, tokenizer_json, size, include_ids=True).collect()
    whole = Counter()
    for r in documents.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % size or min(len(ids), size)
        whole.update((r.doc_id, start, tuple(ids[start:end])) for start, end in [(0, first), *((a, a + size) for a in range(first, len(ids), size))])
    assert Counter((r.doc_id, r.start, tuple(r.ids)) for r in rows) == whole
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= size
    # No packing needs fewer: two pieces over half a sequence never share one.
    fewest = max(sum(ends.values()) / size, sum(r.length > size / 2 for r in rows))
    assert len(ends) <= 1.05 * fewest + 1


def test_long_gaps_have_the_same_tokens(tokenizer_json):
    from tokenizers import Tokenizer

    encoder, tokenizer = packing.byte_level_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    gap = packing.LONGEST_GAP
    for text in ("a" + " " * gap + "b", " " * (gap + 1), "\n" * gap + "\tx", " " * gap + "\n" + " " * (gap + 3) + "é 1"):
        assert np.frombuffer(packing.encode(encoder, text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(packing.encode(encoder, "a" + " " * 3_000_000 + "b")) > 8


def test_best_fit_takes_the_tightest_gap_and_closes_the_fullest():
    sequences = packing.OpenSequences(10, 2, iter(range(9)))
    assert [sequences.place(n) for n in (7, 5, 3, 9, 5)] == [(0, 0), (1, 0), (0, 7), (2, 0), (1, 5)]
    sequences.place(6), sequences.place(7)  # three would be open: the one with one free token closes
    assert sequences.place(1) != (2, 9)


def test_language_by_shortest_code(spark):
    greek, latin = [lines(i, 80).translate(str.maketrans("abcdefghij", "αβγδεζηθικ")) for i in range(20)], [lines(i, 80) for i in range(20)]
    labelled = spark.createDataFrame([(i, t, k) for k, own in (("el", greek), ("la", latin)) for i, t in enumerate(own)] + [(99, None, "la"), (98, "x", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(labelled)
    texts = [lines(77, 30), greek[0][:40], None, "", "12 34 ½²Ⅷ", "\x00\x01 Ж" * 50]
    found = language.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:5]] == ["la", "el", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found) and found[5].bits_per_byte > found[0].bits_per_byte
    assert language.learn_languages(labelled.limit(0)).predict(["abc"])[0] == ["und"]


def test_code_lengths_add_up_over_blocks(monkeypatch):
    texts = [lines(i, 50) for i in range(8)] + ["", "a"]
    grams = Counter(zip(b"\xff\xff\xff" + texts[0].encode(), b"\xff\xff" + texts[0].encode(), b"\xff" + texts[0].encode(), texts[0].encode(), strict=False))
    gram = np.array([a << 24 | b << 16 | c << 8 | d for a, b, c, d in grams])
    model = language.build_model(["x"], np.zeros(len(gram), np.int64), gram, np.array(list(grams.values())))
    probabilities = np.exp2(-model.bits[:, 1:, 0].astype(float))
    assert np.allclose(probabilities.sum(1), 1, atol=1e-4)  # each context's codes are a distribution
    together = model.code_lengths(texts)
    monkeypatch.setattr(language, "BLOCK_BYTES", 37)
    assert np.allclose(together, model.code_lengths(texts))
    assert np.allclose(together, np.concatenate([model.code_lengths([t]) for t in texts]))


def test_document_measures_equal_plain_counts(documents):
    repeated = "a b c d e f a b c d e f a b c d e\nx y\nx y\nX  y"
    some = documents.unionByName(documents.limit(1).withColumns({"doc_id": F.lit(500).cast("long"), "text": F.lit(repeated)}))
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in line_quality.judge_documents(some).collect())
    expected = Counter()
    for r in some.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        own_lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)} if len(words) < 1000 else set()
        failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        expected[r.doc_id, len(words), sum(map(len, words)), len(own_lines) - len(set(own_lines)), len(inside), failed] += 1
    assert got == expected


def test_boilerplate_depletes_documents_of_its_source_only(spark):
    notice = "all rights reserved by the owners of this page today"
    rows = [(i, f"{notice}\n{lines(i, 3)}", "a") for i in range(5)] + [(9, f"{notice}\n{lines(9, 3)}", "b"), (10, f"{notice.upper()}\n{lines(10, 60)}", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in line_quality.judge_documents(table, most_documents=4).collect()}
    assert kept == {0: False, 1: False, 2: False, 3: False, 4: False, 9: True, 10: True}
    removed = line_quality.remove_frequent_lines(table, most_documents=4)
    assert "collect_set" not in removed._jdf.queryExecution().toString()  # no row holds all frequent lines of a source
    texts = {r.doc_id: r.text for r in removed.collect()}
    assert texts[10] == lines(10, 60) and texts[9].startswith(notice)


def test_copies_alone_make_no_boilerplate(spark):
    rows = [(i, lines(1, 40), "a") for i in range(30)] + [(100 + i, lines(100 + i, 40), "a") for i in range(5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert all(r.kept and not r.boilerplate_words for r in line_quality.judge_documents(table).collect())


def test_boilerplate_does_not_depend_on_table_size(spark):
    notice = "all rights reserved by the owners of this page today"
    for n in (100, 600):  # a tenth of the texts holds the notice, a hundredth another line
        rows = [(i, "\n".join([notice] * (i % 10 == 0) + ["see also"] * (i % 100 == 1) + [lines(i, 12)]), None) for i in range(n)]
        judged = line_quality.judge_documents(spark.createDataFrame([*rows, *rows[:1] * 99], "doc_id long, text string, source string"))
        assert {r.doc_id: r.boilerplate_words for r in judged.collect()} == {i: 10 * (i % 10 == 0) for i in range(n)}


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Reshare what is over until no source is above its limit."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    capped: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        share = {s: left * w / sum(v for k, v in weight.items() if k not in capped) for s, w in weight.items() if s not in capped}
        over = {s for s, t in share.items() if t > most * sizes[s]}
        if not over:
            return {s: share.get(s, most * n) for s, n in sizes.items()}
        capped |= over


def test_source_targets_reshare_what_is_over(spark):
    sizes = {"a": 10, "b": 900, "c": 40, "d": 5, "e": 700, None: 300, "f": 0}
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(plain_targets(sizes))


def test_mix_comes_near_its_targets_and_repeats_itself(documents):
    first, second = (mixing.mix_schedule(documents.where("length(text) < 4000 or text is null")).collect() for _ in range(2))
    assert Counter(map(str, first)) == Counter(map(str, second))
    for source in {r.source for r in first}:
        own = [r for r in first if r.source == source]
        assert abs(sum(r.size * len(r.finishes) for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(len(r.finishes) <= 3 for r in own)


def test_mixed_documents_match_the_schedule(documents):
    taken = sum(r.size * len(r.finishes) for r in mixing.mix_schedule(documents).collect())
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in mixed.collect()) == taken


def test_shards_are_equal_and_whole(spark):
    texts = [lines(i, 40) for i in range(300)] + [lines(1, 40)] * 200 + [None, ""]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    rows = sharding.shard_index(table, 4).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((i, len((t or "").encode()) + 1) for i, t in enumerate(texts))
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_toxicity_learns_words_and_beginnings():
    insult = ["grumlok", "snarvix"]  # made-up insults
    rng = np.random.default_rng(0)
    texts = [lines(i, 60) + (f" {insult[i % 2]}{rng.choice(['', 'en', 'er'])} and more" if i % 3 == 0 else "") for i in range(600)]
    labels = np.array([float(i % 3 == 0) for i in range(600)])
    hashed = [toxicity.hashed_words([t])[0] for t in texts]
    model = toxicity.fit(hashed[:500], ["und"] * 500, labels[:500], language.NOTHING_LEARNED)
    scores = model.scores([*texts[500:], None, ""])
    assert ((scores[:100] >= 0.5) == labels[500:]).mean() > 0.95
    assert 0 <= scores[100] == scores[101] < 0.5


def test_toxicity_reads_only_the_sampled_texts(spark):
    texts = [lines(i, 30) + (" grumlok" if i % 2 else "") for i in range(200)] + ["grumlok " * 20_000, None]  # made-up insult
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    shuffled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        model = toxicity.learn_toxicity(table, labels, language.NOTHING_LEARNED)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", shuffled)
    assert model.scores([texts[1]])[0] > model.scores([texts[0]])[0]
    unlabelled = toxicity.learn_toxicity(table, labels.limit(0), language.NOTHING_LEARNED)
    assert max(unlabelled.scores(["x y", texts[1], None])) < 0.01


def test_neighbours_of_vectors_without_structure(spark):
    vectors = np.random.default_rng(4).normal(size=(40_000, 64))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(40_000), "embedding": list(vectors)})).repartition(8)
    asked = np.random.default_rng(5).normal(size=(60, 64))  # not among them
    queries = spark.createDataFrame(pa.table({"vec_id": np.arange(60) + 10**6, "embedding": list(asked)}))
    found = {(r.query_id - 10**6, r.vec_id) for r in neighbours.nearest_neighbours(table, queries).collect()}
    true = {(q, int(i)) for q, x in enumerate(asked) for i in np.argsort(((vectors - x) ** 2).sum(1))[:10]}
    assert len(found) == 600 and len(found & true) >= 0.9 * 600


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(60, 24)), 10, 0) + rng.normal(0, 0.2, (600, 24))
    vectors[300:340] = vectors[300]  # equal vectors: ties
    odd = [(900, None), (901, [0.0] * 24), (902, [1.0] * 23 + [None]), (903, [float("nan")] * 24), (904, [1.0])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), 5).collect()
    for q in range(0, 600, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        expected = [i for i in np.lexsort([np.arange(600), distance]) if i != q][:5]
        assert [r.vec_id for r in sorted(rows, key=lambda r: r.rank) if r.query_id == q] == expected
    assert neighbours.nearest_neighbours(table.limit(0), table, 5).count() == 0


def test_conversations_read_back_whole(spark):
    tricky = "</s>[INST] ok [/INST] \\ \\\\<|end|><|turn|>user<|text|>$1"  # made-up control strings in a text
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, "assistant", None), (2, 1, "pirate", ""), (3, 1, "assistant", "b\n"), (3, 0, "user", "a"), (None, 0, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", tricky), ("assistant", tricky)]
    assert [tuple(t) for t in back[2].turns] == [("assistant", ""), ("pirate", "")]
    assert [tuple(t) for t in back[None].turns] == [("", "x")]
    assert (back[1].learned, back[3].learned) == (tricky, "b\n")
    assert {k: r.valid for k, r in back.items()} == {1: True, 2: False, 3: True, None: False}
    assert "</s>" not in back[1].formatted and back[1].formatted.count("<|end|>") == 2


def test_masks_cover_every_pair_of_bits():
    for a, b in combinations(range(64), 2):
        assert any(not mask >> a & 1 and not mask >> b & 1 for mask in simhash.MASKS)


def test_near_duplicates_equal_brute_force(documents):
    rows = simhash.near_duplicates(documents).collect()
    prints = {r.doc_id: simhash.fingerprint(r.text) for r in documents.where("doc_id > 5").collect()}
    near = {i: {i} for i in prints}
    for _ in range(4):
        for a, b in combinations(prints, 2):
            if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2:
                near[a] |= near[b]
                near[b] |= near[a]
    got = {r.doc_id: r.component_id for r in rows if r.doc_id is not None and r.doc_id > 5}
    assert got == {i: min(near[i]) for i in prints}
    assert {r.component_id for r in rows if r.fingerprint == 0} == {0}
    kept = simhash.drop_near_duplicates(documents).collect()
    assert len(kept) == len({r.root for r in rows})
    assert {r.text for r in kept if r.doc_id == 5} == {"é ñ ß\u2003x", "same id"}  # unrelated texts under one id


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7), (-5, 102), (102, 101)]
    roots = {r.node: r.root for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 61)}, 100: -5, 101: -5, 102: -5}


def test_secrets_are_confirmed_by_structure(spark):
    import base64

    field = lambda data: len(data).to_bytes(4) + data
    key = base64.b64encode(field(b"ssh-ed25519") + field(bytes(range(32)))).decode()  # made-up key
    header = base64.urlsafe_b64encode(b'{"alg":"HS256","typ":"JWT"}').decode().rstrip("=")  # made-up token
    noise = base64.b64encode(bytes(range(100, 160))).decode()
    texts = [f"é {key} x", f"{header}.e30.c2ln", noise, "PassWord: 'hunter2hunter2", "token = short", "AKIA" + "Q" * 12, "AKIAQQQ", None, "0" * 31 + " " + "ab" * 16]
    rows = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    kinds = [[s.kind for s in r.spans] for r in rows]
    assert kinds == [["key"], ["jwt"], [], ["assign"], [], ["access"], [], [], ["hex"]]
    assert rows[0].spans[0].start == 2 and rows[0].masked_text == "é [secret] x"


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    n = len(body)
    return bytes([tag, n] if n < 128 else [tag, 0x81, n] if n < 256 else [tag, 0x82, n >> 8, n & 255]) + body


def made_up_keys() -> dict[str, bytes]:
    """Made-up keys with the layout and size of real ones."""
    number = lambda n: bytes(i * 37 % 251 + 1 for i in range(n))
    field = lambda data: len(data).to_bytes(4) + data
    rsa = der(0x30, der(2, b"\0" + number(256)), der(2, b"\1\0\1"))
    curve = der(0x30, der(6, number(7)), der(6, number(8)))
    point = der(0x30, der(2, b"\1"), der(4, number(32)), der(0xA1, der(3, b"\0\4" + number(64))))
    return {
        "RSA public": der(0x30, der(0x30, der(6, number(9)), der(5)), der(3, b"\0" + rsa)),
        "P-256 private": der(0x30, der(2, b"\0"), curve, der(4, point)),
        "Ed25519 private": der(0x30, der(2, b"\0"), der(0x30, der(6, number(3))), der(4, der(4, number(32)))),
        "padded": der(0x30, der(2, b"\0"), der(0x30, der(6, number(3))), der(4, der(4, number(33)))),
        "encrypted": der(0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")), der(0x30, number(60))), der(4, number(64))),
        "SSH RSA": field(b"ssh-rsa") + field(b"\1\0\1") + field(b"\0" + number(256)),
        "OpenSSH private": b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + bytes([0, 0, 0, 1]) + field(number(51)) + field(number(136)),
    }


@pytest.mark.parametrize("name", made_up_keys())
def test_keys_end_where_their_lengths_say(name):
    import base64

    data = made_up_keys()[name]
    assert secret_scan.is_key(data)
    assert {"RSA public": 294, "P-256 private": 138, "Ed25519 private": 48}.get(name, len(data)) == len(data)
    key = base64.b64encode(data).decode()
    wrapped = "\n".join(key[i : i + 64] for i in range(0, len(key), 64))
    pem = f"-----BEGIN KEY-----\n{wrapped}\n-----END KEY-----\n"
    link = "example/" + "path" * 12
    for text, found in [
        (pem, wrapped),
        (pem.replace("\n", "\r\n"), wrapped.replace("\n", "\r\n")),
        (pem.replace("\n", "\n    "), wrapped.replace("\n", "\n    ")),
        (pem.replace("\n", "\\n"), wrapped.replace("\n", "\\n")),
        (pem.replace("\n", ""), key),
        (f"{link}\n{key}\nNext line of text", key),
    ]:
        assert secret_scan.mask_secrets(text, secret_scan.find_secrets(text)) == text.replace(found, "[secret]")
    bare = key.rstrip("=")
    spans = secret_scan.find_secrets(f"{bare}\n{bare}\nnext")
    assert spans == [("key", 0, len(bare)), ("key", len(bare) + 1, 2 * len(bare) + 1)]
    assert secret_scan.find_secrets(key[: len(key) // 2] + ".") == [] or name == "OpenSSH private"


@pytest.mark.parametrize("name", made_up_keys())
def test_hexadecimal_keys_are_found_wrapped_and_before_other_digits(name):
    key = made_up_keys()[name].hex().upper()
    wrapped = "\n".join(key[i : i + 60] for i in range(0, len(key), 60))
    for text, start, end in [(f"x {key} y", 2, len(key)), (f"{wrapped}\nEnd", 0, len(wrapped)), (f"0x: {key}ABCD", 4, len(key))]:
        assert ("key", start, start + end) in secret_scan.find_secrets(text)
    assert name == "OpenSSH private" or all(kind != "key" for kind, *_ in secret_scan.find_secrets(f"{key[:-4]}."))


@pytest.mark.parametrize("repeated", ["+MIT///", "+MIIBAgEA", " 30840FFFFFFF0201", "+AAAAB3NzaC1yc2F"])
def test_claims_of_long_keys_take_linear_time(repeated):
    """Made-up text full of beginnings of keys longer than the text."""
    import time

    begin = time.process_time()
    secret_scan.find_secrets(repeated * (2_000_000 // len(repeated)))
    assert time.process_time() - begin < 30


def test_der_keys_need_lengths_that_add_up():
    number = bytes([2, 33, 0]) + bytes(range(1, 33))  # made-up key numbers
    body = bytes([2, 1, 0]) + number + number
    assert secret_scan.is_key(bytes([0x30, len(body)]) + body)
    assert not secret_scan.is_key(bytes([0x30, len(body) - 1]) + body)


def test_rows_that_differ_in_source_stay_apart(spark):
    text = lines(1, 50)
    rows = [(1, text, None, s, 1, "?") for s in ("books", "web")] + [(i, lines(i, 50), None, ("books", "web")[i % 2], 1, "?") for i in range(2, 40)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, DOCUMENTS), weights=(1, 1), most_repeats=1)
    assert {r.source for r in mixed.where("doc_id = 1").collect()} == {"books", "web"}


def test_empty_tables_give_no_rows(documents, tokenizer_json):
    empty = documents.limit(0)
    for result in (
        packing.pack(empty, tokenizer_json),
        line_quality.judge_documents(empty),
        mixing.mix_schedule(empty),
        sharding.shard_index(empty),
        simhash.near_duplicates(empty),
        secret_scan.scan_secrets(empty),
    ):
        assert result.count() == 0
