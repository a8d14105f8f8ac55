"""Near copies, repeated passages and lines, the training mix, and token files."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulstar.llm import queries
from haulstar.llm.components import connected_components
from haulstar.llm.line_dedup import remove_repeated_lines
from haulstar.llm.mixing import mix_order, mix_sources, pfair_plan, quotas
from haulstar.llm.simhash import _allowed, drop_near_copies, fingerprint, linked_pairs, simhash_groups
from haulstar.llm.substring_dedup import chunk_ends, remove_repeated_passages
from haulstar.llm.token_files import TextEncoder, pack_planes, read_token_files, unpack_planes, write_token_files

DOCS = "doc_id long, text string, source string, first string, turn long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


def docs_of(spark, texts, source="a"):
    """Documents with extra columns whose names the operators might use themselves."""
    return spark.createDataFrame([(i, t, source, "x", 1) for i, t in enumerate(texts)], DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, limit=4):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= limit and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_fingerprints():
    rng = random.Random(2)
    for text in [None, "", " \t\n", "One", "A b", "ÄB  c\x0bd\u00a0e f", "a a a a a a a", prose(rng, 300), prose(rng, 70_000)]:
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_trie_join_finds_every_pair():
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(150)]
    for v in values[:60]:
        for _ in range(4):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                v ^= 1 << bit
            values.append(v)
    values = np.unique(np.array(values, dtype=np.uint64))
    everywhere = np.full(64, 4)
    found = {(int(a), int(b)) for i, j in linked_pairs(values, 4, everywhere) for a, b in zip(values[i], values[j])}
    wanted = {(int(a), int(b)) for n, a in enumerate(values) for b in values[n + 1:] if (int(a) ^ int(b)).bit_count() <= 4}
    assert found == wanted and len(wanted) > 100
    sizes, allowed = _allowed(4)
    turned = set()
    for t in range(5):
        shift = t * sizes[0]
        rotated = np.unique(np.array([((int(v) << shift) | (int(v) >> (64 - shift))) % (1 << 64) for v in values], dtype=np.uint64))
        back = [((int(v) >> shift) | (int(v) << (64 - shift))) % (1 << 64) for v in rotated]
        turned |= {(min(back[a], back[b]), max(back[a], back[b])) for i, j in linked_pairs(rotated, 4, allowed) for a, b in zip(i, j)}
    assert turned == wanted


def test_near_duplicate_groups(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "short", "Short"] + [prose(rng, 400) for _ in range(12)]
    for base in texts[5:12]:
        for _ in range(6):
            words = base.split()
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[5]] * 20
    rng.shuffle(texts)
    docs = docs_of(spark, texts)
    rows = {r.doc_id: r for r in simhash_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in rows.items()} == prints
    groups = plain_groups(prints)
    assert {i: r.component_id for i, r in rows.items()} == groups
    kept = drop_near_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values())) and kept.columns == docs.columns
    assert simhash_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(14)
    a, b, c, d, e, f = (prose(rng, 300) for _ in range(6))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (None, c), (3, d), (3, e), (4, e), (0, d), (5, f)]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, n int")
    kept = drop_near_copies(docs)
    assert sorted((r.text, -1 if r.doc_id is None else r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, -1), (c, -1), (d, 0), (e, 3), (f, 5)])
    assert kept.columns == docs.columns and all(rows[r.n] == (r.doc_id, r.text) for r in kept.collect())


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1000, i) for i in range(1001, 1100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 1000 for i in range(1000, 1100)}}


def test_repeated_passages_are_cut_from_later_documents(spark):
    rng = random.Random(8)
    passage = prose(rng, 60)
    clean = [prose(rng, 200) for _ in range(20)]
    texts = [None, "", "a b"] + clean + [prose(rng, n) + " " + passage + " " + prose(rng, 80) for n in range(5, 45)] + [clean[0], clean[0]]
    docs = docs_of(spark, texts)
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert [rows[i].text for i in range(23)] == texts[:23]
    assert rows[23].text == texts[23]
    cut = [len(passage) - rows[i].n_removed for i in range(24, 63)]
    assert max(cut) < len(passage) * 2 / 3 and np.median(cut) < len(passage) / 2
    assert all(len(rows[i].text.encode()) + rows[i].n_removed == len(texts[i].encode()) for i in range(24, 63))
    assert [rows[i].text for i in (63, 64)] == ["", ""]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_phrases_from_different_places_are_no_passage(spark):
    rng = random.Random(15)

    def always_ends_a_chunk(word):
        for _ in range(40):
            head = f"{prose(rng, 6)} {word} "
            if len(head) not in chunk_ends(f"{head}{prose(rng, 6)}".encode())[0]:
                return False
        return True

    mark = next(w for w in ("".join(rng.choice("abcdefgh") for _ in range(16)) for _ in range(20_000)) if always_ends_a_chunk(w))
    a, b, c, d = (f"{prose(rng, 4)} {mark}" for _ in range(4))
    texts = [f"{prose(rng, 20)} {mark} {part} {prose(rng, 20)}" for part in (f"{a} {b}", f"{b} {c}", d, f"{a} {b} {c} {d}")]
    assert [r.n_removed for r in remove_repeated_passages(docs_of(spark, texts)).collect()] == [0] * 4


def test_repeats_in_text_without_spaces(spark):
    rng = random.Random(16)

    def unbroken(letters, n):  # made-up text
        return "".join(rng.choice(letters) for _ in range(n))

    han, code = [chr(c) for c in range(0x4E00, 0x5200)], "ABCDEFabcdef0123456789+/"
    texts = []
    for letters in (han, code):
        passage, whole = unbroken(letters, 300), unbroken(letters, 60 if letters is han else 200)
        texts += [unbroken(letters, 100) + passage, whole, unbroken(letters, 150) + passage + unbroken(letters, 90), whole, "=" * 500, "=" * 500]
    rows = {r.doc_id: r for r in remove_repeated_passages(docs_of(spark, texts)).collect()}
    for at, size in ((0, 3), (6, 1)):
        assert [rows[at + i].n_removed for i in (0, 1)] == [0, 0] and rows[at + 3].text == rows[at + 5].text == ""
        assert 200 * size < rows[at + 2].n_removed <= 300 * size and "\ufffd" not in rows[at + 2].text
    long = unbroken(han, 800_000).encode()
    ends, words = chunk_ends(long)
    assert ends[-1] == len(long) and not (ends % 3).any() and np.diff(ends).max() < 1000 and abs(words.sum() - len(long) / 6) < len(long) / 60


def test_chunks_cover_the_text_and_depend_on_nearby_words_only():
    rng = random.Random(12)
    text = prose(rng, 400_000).encode()
    ends, words = chunk_ends(text)
    assert ends[-1] == len(text) and words.sum() == 400_000 and words.max() < 40
    moved, _ = chunk_ends(b"some words more " + text)
    assert len(np.setdiff1d(moved - 16, ends)) <= 3
    for odd in (b"", b" ", b"a", b" a ", b"a " * 50, b"\n\na\n\n b"):
        ends, words = chunk_ends(odd)
        assert words.sum() == len(odd.split()) and (ends[-1] if odd else 0) == len(odd)


def test_rows_that_repeat_an_id_do_not_remove_each_other(spark):
    text = "\n".join(prose(random.Random(n), 30) for n in range(5))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text)], "doc_id long, text string")
    for remove in (remove_repeated_passages, remove_repeated_lines):
        assert [(r.text, r.n_removed) for r in remove(docs).collect()] == [(text, 0)] * 4


def plain_line_dedup(texts):
    seen, gone = {}, {}
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        for at in range(len(lines) - 2):
            speaks = re.search(r"[^\W_]", "".join(lines[at:at + 3]))
            if speaks and seen.setdefault(tuple(lines[at:at + 3]), (doc_id, at)) != (doc_id, at):
                gone.setdefault(doc_id, set()).update(range(at, at + 3))
    return {i: t if i not in gone else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[i]) for i, t in enumerate(texts)}


def test_repeated_line_windows(spark):
    rng = random.Random(9)
    texts = [None, "", "\n\n\n\n", "a\nb", "a\nb\nc", "x\na\nb\nc\ny", "a\nb\nc\na\nb\nc"] + [
        "\n".join(rng.choice("abcde") for _ in range(rng.randint(1, 12))) for _ in range(60)]
    docs = docs_of(spark, texts)
    found = remove_repeated_lines(docs)
    assert {r.doc_id: r.text for r in found.collect()} == plain_line_dedup(texts)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_every_source_stays_within_one_block_of_its_share():
    for weights in ({"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 1}, {str(i): i + 1 for i in range(20)}, {"a": 997, "b": 1, "c": 1, "d": 1}):
        share = quotas(weights, 200)
        period, taken = sum(share.values()), dict.fromkeys(share, 0)
        plan = sorted(pfair_plan(share), key=lambda x: x[2])
        assert [slot for _, _, slot in plan] == list(range(period))
        for source, nth, slot in plan:
            assert nth == taken[source]
            taken[source] += 1
            assert all(abs(taken[s] - share[s] * (slot + 1) / period) < 1 for s in share)


def test_mix_keeps_every_document_and_its_proportions(spark):
    rows = [(i, "x" * (i % 7), s) for i, s in enumerate(["a"] * 600 + ["b"] * 300 + [None] * 100)] + [(None, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_order(docs, {"a": 0.5, "b": 0.4, "": 0.1}, block_size=1, period=10, by_characters=False).orderBy("slot", "turn").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in mixed) == sorted((r[0] is None, r[0] or 0) for r in rows)
    assert len({r.slot for r in mixed}) == len(rows)
    taken = {"a": 0, "b": 0, None: 0}
    for n, r in enumerate(mixed[:700], 1):
        taken[r.source] += 1
        assert all(abs(taken[s] - w * n) < 1 for s, w in (("a", 0.5), ("b", 0.4), (None, 0.1)))
    assert mix_sources(docs).columns == docs.columns and mix_sources(docs.limit(0)).count() == 0


def test_planes_round_trip():
    for n in (0, 1, 70_000, 200_000):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert np.array_equal(unpack_planes(pack_planes(ids)), ids)


def test_cached_words_encode_like_whole_texts():
    rng = random.Random(10)
    pieces = ["a", "don't", "Ünï", " ", "  ", "\n", "\t", "\u00a0", "12", "!!", "<|endoftext|>", "😀", "word", "\r\n", "\x1c", "\u2028", "\x85", "Größe,", "été.", "É×", "ª", ",.", "Ǆ"]
    texts = ["", " ", "a ", " a"] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(8000)]
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    plain = Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_round_trip(spark, scratch_dir):
    rng = random.Random(11)
    texts = [None, "", "one", prose(rng, 200_000)] + [prose(rng, rng.randint(1, 300)) for _ in range(300)]
    ids = list(range(-5, len(texts) - 5))
    rng.shuffle(ids)
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    write_token_files(docs, f"{scratch_dir}/tokens", TOKENIZER)
    found = {r.doc_id: r for r in read_token_files(spark, f"{scratch_dir}/tokens").collect()}
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    for doc_id, text in sorted(zip(ids, texts)):
        wanted = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        row = found.pop(doc_id)
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(wanted) // 4, zlib.crc32(wanted))
        start += row.n_tokens
    assert not found
    write_token_files(docs.limit(0), f"{scratch_dir}/none", TOKENIZER)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, data_dir, folder):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, f"{data_dir}/{folder}")
    n = queries.read_table(spark, f"{data_dir}/{folder}", "documents").count()
    assert 0.6 * n < result.count() <= n
    last = result.orderBy("start").tail(1)[0]
    assert last.start + last.n_tokens == result.groupBy().sum("n_tokens").first()[0]


def test_pipeline_keeps_documents_without_language_labels(spark, scratch_dir):
    import corpus_pipeline

    rng = random.Random(13)
    rows = [(i, prose(rng, 50), "a", None) for i in range(12)] + [(12, None, "a", None), (13, "12 !?", "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    items = spark.createDataFrame([(1, "a question that no document holds")], "item_id long, text string")
    for name, table in (("null", docs), ("none", docs.drop("lang"))):
        table.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        items.write.parquet(f"{scratch_dir}/{name}/benchmark.parquet")
        assert sorted(r.doc_id for r in corpus_pipeline.run(spark, f"{scratch_dir}/{name}").collect()) == list(range(12))


def test_layout_lines_of_clean_texts_stay(spark):
    code = ["class A {\n  int f() {\n    if (x) {\n      return 1;\n    }\n  }\n}\n", "class B {\n  int g() {\n    if (y) {\n      go(2);\n    }\n  }\n}\n",
            "first part\n\n\n\nsecond part", "other text\n\n\n\nwith a break"]
    docs = docs_of(spark, code).withColumn("gone", F.lit(1)).withColumn("_later", F.lit(2))
    cleaned = remove_repeated_lines(docs)
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == code
    assert cleaned.columns == [*docs.columns, "n_removed"]
    assert [r.text for r in remove_repeated_passages(docs).orderBy("doc_id").collect()] == code


def test_pipeline_drops_other_languages(spark, data_dir):
    import corpus_pipeline

    docs = queries.read_table(spark, f"{data_dir}/sf0.001", "documents")
    kept = corpus_pipeline.keep_languages(spark, docs, data_dir, languages=["fr"])
    langs = {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()}
    assert langs["fr"] >= 0.9 * docs.where("lang = 'fr'").count() and langs["fr"] > 0.9 * sum(langs.values())
    assert kept.columns == docs.columns
