"""Operators on training text against plain Python versions, with odd rows.  All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from equity_income.llm import batches, chat, decontamination, fingerprints, languages, neural, packing, personal_data, queries, similarity, tokens, urls

DOCUMENTS = "doc_id long, text string, lang string, n_chars long, score double, document string"
LONG = "ein sehr langes Wort und noch eins " * 3000


def documents(spark, texts, first=1):
    """Documents with columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "en", len(t or ""), 0.5, "kept") for i, t in enumerate(texts, first)], DOCUMENTS)


ODD = [None, "", " \n\t ", "one", "one", "one two three", LONG, "x" * 20_000, "tab\tand\u00a0space\u2003é 汉字 \U0001f600", "ends with space ", " a  b   c\n\n d"]


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_hold_for_every_prefix(spark):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path, tool = tokenizer(name)
        count = lambda text: len(tool.encode(text, add_special_tokens=False).ids)
        texts = [*ODD, "It's a test <|endoftext|> isn't it?  12 345\n\n  x"]
        rows = {r.doc_id: r for r in tokens.count_tokens(documents(spark, texts), path, limit=5).collect()}
        assert all(rows[i].n_tokens == count(t or "") and rows[i].n_bytes == len((t or "").encode()) for i, t in enumerate(texts, 1))
        assert all(rows[i].document == "kept" for i in rows)
        short = [t for t in texts if t and len(t) < 100]
        for row, text in zip(tokens.count_tokens(documents(spark, short), path, limit=5, store_prefixes=True).orderBy("doc_id").collect(), short):
            exact = [count(text[:k]) for k in range(len(text) + 1)]
            assert np.frombuffer(row.prefix_tokens, "<u4").tolist() == exact
            assert row.fitting_chars == max(k for k, n in enumerate(exact) if n <= 5)
    assert tokens.count_tokens(documents(spark, []), path).count() == 0


def test_prefix_counts_equal_those_of_the_library():
    rng = random.Random(1)
    parts = ["the", "They're", "'ll", "'", "'r", "!!'s", " ", "  ", "\n", "\t", "\x1c", "\u00a0", "e\u0301", "\u0301\u0323", "İ", "Σ", "漢字", "\u1100\u1161\u11a8", "12", "²", "abab", "<|endoftext|>", "<|end", "--", "\U0001f600", "ß", "ing", "zq="]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(300)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path, tool = tokenizer(name)
        counter = tokens.PrefixTokenizer(tokens.read_definition(path))
        for text in texts:
            made = tool.encode_batch_fast([text[:k] for k in range(len(text) + 1)], add_special_tokens=False)
            assert counter.prefix_counts(text).tolist() == [len(m.ids) for m in made], text


def test_long_texts_without_single_spaces_are_counted_in_one_pass(spark):
    path, tool = tokenizer("word_bpe_49k.json")
    texts = ["\n".join(["river", "stone", "garden"] * 10_000), "汉字好" * 30_000, "two  spaces\t" * 10_000]
    started = time.monotonic()
    rows = tokens.count_tokens(documents(spark, texts), path).orderBy("doc_id").collect()
    assert time.monotonic() - started < 60
    for row, text in zip(rows, texts):
        count = lambda k: len(tool.encode(text[:k], add_special_tokens=False).ids)
        assert row.n_tokens == count(len(text)) and count(row.fitting_chars) <= 2048 < count(row.fitting_chars + 1)


def test_fast_byte_tokenizer_gives_the_library_s_ids():
    path, tool = tokenizer("byte_bpe_50k.json")
    fast = tokens.ByteTokenizer(tokens.read_definition(path))
    characters = [f"a{c}b {c}{c} 1{c}" for c in map(chr, range(0x30000)) if not "\ud800" <= c <= "\udfff"]
    texts = [*(t or "" for t in ODD), "a <|endoftext|> b<|endof", " " * 1_200_000 + "x", *characters]
    for text, made in zip(texts, tool.encode_batch_fast(texts, add_special_tokens=False)):
        assert fast.ids(text) == np.array(made.ids, "<u4").tobytes(), text[:20]


def test_packing_places_every_token_once(spark):
    path, tool = tokenizer("byte_bpe_50k.json")
    texts = [*ODD, *("word " * n for n in range(1, 60))]
    ids = {i: [*tool.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts, 1)}
    rows = packing.pack_documents(documents(spark, texts), path, capacity=64).collect()
    assert Counter(r.doc_id for r in rows).keys() == ids.keys()
    sequences = defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
        assert r.piece == 0 or r.length == 64
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 64) + 2
    assert packing.pack_documents(documents(spark, []), path).count() == 0


def test_plan_fills_sequences_like_single_best_fit():
    rng = random.Random(3)
    counts = Counter(rng.randint(1, 30) for _ in range(500))
    rooms = []
    for length in sorted(counts.elements(), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        at = min(fits, key=rooms.__getitem__) if fits else len(rooms)
        rooms[at : at + 1] = [(rooms[at] if fits else 30) - length]
    slots = packing.plan_slots(dict(counts), 30)
    used = {first + k for _, _, number, first, _ in slots for k in range(number)}
    assert len(used) == len(rooms)
    assert Counter({n: sum(s[2] for s in slots if s[0] == n) for n in counts}) == counts


def test_fingerprints_of_edited_texts(spark):
    texts = [*ODD, "a b c\nd e f g\nh i j k l m", "h i j k l m\na b c\nd e f g"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    for i, text in enumerate(texts, 1):
        old, after = text or "", (texts[i - 2] if i > 1 else texts[-1]) or ""
        edited = old[: len(old) - len(old) // 3] + after[: len(old) // 3]
        assert rows[i].n_chars == len(old) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].fingerprint == fingerprints.as_string(fingerprints.fingerprint(old))
        assert rows[i].edited_fingerprint == fingerprints.as_string(fingerprints.fingerprint(edited))
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[len(texts)].fingerprint == rows[len(texts) - 1].fingerprint  # paragraphs in another order
    assert fingerprints.fingerprint_edits(docs.union(docs)).count() == 2 * len(texts)
    assert fingerprints.fingerprint_edits(documents(spark, [])).count() == 0


def test_fingerprints_of_long_repetitive_texts():
    word = "again "
    whole, most = (fingerprints.fingerprint(word * n) for n in (70_000, 45_000))
    assert fingerprints.likeness(whole, most) > 0.99
    assert fingerprints.likeness(whole, fingerprints.fingerprint("quite another text")) < 0.3
    assert (fingerprints.fingerprint("line\n" * 65_536) != fingerprints.fingerprint("")).any()
    parts = [fingerprints.fingerprint(line) for line in ("a b c d", "e f g h", "a b c d")]
    assert (sum(parts) == fingerprints.fingerprint("e f g h\na b c d\na b c d")).all()


def test_documents_in_many_ranges_follow_each_other(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "READ_TOGETHER", 7)
    ids = random.Random(1).sample(range(-500, 10_000), 90)
    docs = spark.createDataFrame([(i, f"text number {i} of some") for i in ids], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    for r in fingerprints.fingerprint_edits(docs).collect():
        old, after = (f"text number {i} of some" for i in (r.doc_id, order[(order.index(r.doc_id) + 1) % len(order)]))
        edited = old[: len(old) - len(old) // 3] + after[: len(old) // 3]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def plain_groups(texts):
    """Components by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    up = {i: i for i in sets}

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                up[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LONG_LIST", 10)  # so that some shingles have long lists
    rng, vocabulary = random.Random(5), [f"w{i}" for i in range(300)]
    texts = ["", None, " \n", "Hello there", "hello THERE", "hello there you"]
    for group in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(1, 60))]
        for _ in range(60 if group == 0 else rng.randint(1, 6)):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs).collect()}
    assert got == plain_groups(dict(enumerate(texts, 1)))
    assert similarity.similar_documents(documents(spark, [])).count() == 0


def test_documents_with_a_common_phrase_are_not_compared_whole(spark, monkeypatch):
    compared, links = [], similarity._links

    def seen(pairs, *rest):
        compared.extend((r.a, r.b) for r in pairs.collect())
        return links(pairs, *rest)

    monkeypatch.setattr(similarity, "_links", seen)
    texts = [" ".join(f"w{i}x{k}" for k in range(20)) + " " + " ".join(f"common{k}" for k in range(20)) for i in range(30)]
    got = similarity.similar_documents(documents(spark, [*texts, texts[4] + " again"])).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(1, 31)} | {31: 5}
    assert set(compared) == {(5, 31)}


def test_pairs_met_by_chance_end_before_more_is_joined(spark):
    row = lambda a, b, shared, code=-1: (a, b, shared, code, 100, 100, 0)
    pairs = [row(1, 2, 1), row(1, 3, 5), row(1, 3, 6), row(4, 5, 8), row(4, 6, 8), row(7, 8, 12)]
    lists = [row(a, a, 0, code) for a in (4, 5) for code in range(4)]
    product = spark.createDataFrame(pairs + lists, "a long, b long, shared long, code long, size long, size_b long, place long")
    # Of 100 and 100 shingles, 86 must be shared; up to 74 follow the first ones.
    assert {(r.a, r.b, r.shared) for r in similarity._that_can_link(product, 75).collect()} == {(4, 5, 8), (7, 8, 12)}
    assert {(r.a, r.b) for r in similarity._that_can_link(product.replace(6, 7, "shared"), 75).collect()} == {(1, 3), (4, 5), (7, 8)}


def test_documents_without_copies_are_not_moved(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(40)]
    rows = [(i - 10, t) for i, t in enumerate(texts)] + [(100, texts[3]), (101, texts[30]), (None, texts[5]), (2**62, "Alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    places = lambda df: {tuple(sorted(r.ids)) for r in df.groupBy(F.spark_partition_id()).agg(F.collect_list("doc_id").alias("ids")).collect()}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if there were very many copies
    try:
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        assert sorted(kept.collect(), key=str) == sorted((r for r in docs.collect() if r.doc_id not in (100, 101)), key=str)
        before = places(docs.where("doc_id not in (100, 101)"))
        assert len(before) > 1 and before <= places(kept)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_words_that_are_learned_from_take_little_memory():
    lattice = languages.Lattice(["abab", "ba", "b"], languages.piece_finder({"▁": 1, "a": 2, "b": 3, "ab": 4}))
    for steps in (lattice.by_end, lattice.by_start):
        held = [arcs for _, arcs, _ in steps]
        assert sum(a.nbytes for a in held) == 16 * sum(a.shape[1] for a in held) > 0


def test_benchmark_passages_match_a_plain_search(spark):
    rng, vocabulary = random.Random(2), [f"w{i}" for i in range(40)] + ["é1", "Ärger"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([3, 9, 10, 14, 30])))) for i in range(12)]
    items += [(90, None), (91, "..."), (None, "nobody owns this line"), (1, "second text of one")]
    texts = [None, "", "?!", "nobody OWNS this-line now", LONG]
    for _ in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 40))]
        item = rng.choice(items)[1] or ""
        cut = rng.randint(0, 12)
        texts.append(", ".join(words) + " " + " ".join(item.upper().replace("É", "é").replace("Ä", "Ä").split()[cut : cut + rng.randint(5, 20)]))
    word, fold = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"), lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    windows = defaultdict(set)
    for i, text in items:
        found = word.findall(fold(text))
        for k in range(max(len(found) - 9, 1) if found else 0):
            windows[tuple(found[k : k + 10])] |= {str(i)} - {"None"}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.find_benchmark_text(documents(spark, texts), benchmark, clean=True).collect()}
    for i, text in enumerate(texts, 1):
        words, hit, names = word.findall(fold(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (found := tuple(words[k : k + size])) in windows:
                    hit.update(range(k, k + size))
                    names |= windows[found]
        assert (rows[i].n_words, rows[i].n_hit, rows[i].item_ids) == (len(words), len(hit), sorted(names))
        assert word.findall(fold(rows[i].clean_text)) == [w for k, w in enumerate(words) if k not in hit]
    kept = decontamination.remove_benchmark_text(documents(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if not r.n_hit} and kept.columns == documents(spark, []).columns
    assert decontamination.find_benchmark_text(documents(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_a_benchmark_in_blocks_finds_the_same(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice("abcdefgh") for _ in range(n))
    texts = [None, "", "...", *(words(rng.randrange(1, 400)) for _ in range(40))]
    items = [(i % 25, words(rng.choice([2, 3, 5, 30]))) for i in range(30)] + [(None, words(5)), (7, None), (40, "a " * 500), (41, "a " * 500)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, [*texts, "b " + "a " * 30]).withColumn("_", F.lit("mine")).withColumn("n_hit", F.lit("replaced"))

    def found(**options):
        return sorted(decontamination.find_benchmark_text(docs, benchmark, window=5, clean=True, **options).collect(), key=lambda r: r.doc_id)

    whole = found()
    assert found(block_chars=600) == whole and {r["_"] for r in whole} == {"mine"}
    assert {"40", "41"} <= set(whole[-1].item_ids) and len({len(r.item_ids) for r in whole}) > 3


def test_plain_personal_data_matches_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab@.%_+- 0123456789()4") for _ in range(rng.randint(0, 60))) for _ in range(20_000)]
    for text in [*texts, "pay 4111 1111 1111 1111 now", "1.2.3.4.5 00001.2.3.4 256.1.1.1"]:
        want = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
                good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None, "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}
                want += [(kind, *m.span())] * bool(good[kind])
        assert personal_data.listed(personal_data.plain_spans(text)) == personal_data.listed(want)


def test_tagger_finds_other_forms_and_leaves_clean_text(spark):
    texts = [None, "", LONG, "please ring (555) 555-0199 tonight", "her password=1f9c3e7a5b2d was seen", "mail me@example.org, not version 3.", "In 1999 there were 12 of 30 left, see page 4."]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts), mask=True).collect()}
    assert [rows[i].masked_text for i in (1, 2, 3)] == [None, "", LONG]
    assert rows[4].masked_text == "please ring <phone> tonight" and rows[4].plain == ""
    assert rows[5].masked_text == "her password=<secret> was seen"
    assert rows[6].masked_text == "mail <email>, not version 3."
    assert rows[7].spans == ""
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def test_tagger_finds_secrets_of_letters_and_spelled_out_addresses(spark):
    # Made-up credentials and addresses.
    texts = ["her password=correcthorse was seen", "write JANE AT EXAMPLE DOT COM now", "the password was wrong, so we met at the gate"]
    rows = personal_data.find_personal_data(documents(spark, texts), mask=True).orderBy("doc_id").collect()
    assert [r.masked_text for r in rows] == ["her password=<secret> was seen", "write <email> now", texts[2]]


# Made-up lines that the tagger was not trained on, with what it should find.
UNSEEN = [
    ("write to max@example.org jane at example dot com", ["jane at example dot com"]),
    ("call 555-0172 555-0188 now", ["555-0172", "555-0188"]),
    ("ring 030 1234567 today", ["030 1234567"]),
    ("her phone: 0407654321", ["0407654321"]),
    ("passwd: hunter2", ["hunter2"]),
    ("api_key=zebra", ["zebra"]),
    ("my password=wintertales was changed", ["wintertales"]),
    ("mail [peter at sample dot net] please", ["peter at sample dot net"]),
    ("fax 020 5550 0121 for bookings", ["020 5550 0121"]),
    ("the token 7c1d9e3fa2b84065d1c7 has leaked", ["7c1d9e3fa2b84065d1c7"]),
    ("population 1 234 567", []),
    ("born 12 05 1987 in Rome", []),
    ("Commit 3f2a9bc", []),
    ("card 4000.0012.3456.7890 charged", []),
    ("parcel 6625883203433323 arrived", []),
    ("they met at noon, dot your letters", []),
    ("the score was 4-2 in 1998", []),
    ("a password should be long", []),
    ("room 12 and room 14 are free", []),
    ("it rose from 1200 to 3400 in 2020", []),
]


def test_tagger_on_unseen_lines(spark):
    rows = personal_data.find_personal_data(documents(spark, [line for line, _ in UNSEEN])).orderBy("doc_id").collect()
    hits = misses = alarms = 0
    for r, (line, wanted) in zip(rows, UNSEEN):
        added = set(r.spans.split(",")) - set(r.plain.split(",")) - {""}
        found = {line[int(s.split(":")[1]) : int(s.split(":")[2])] for s in added}
        hits, misses, alarms = hits + len(found & set(wanted)), misses + len(set(wanted) - found), alarms + len(found - set(wanted))
    assert hits >= 10 and alarms <= 1, (hits, misses, alarms)


def test_words_of_all_texts_are_never_in_memory_together():
    tagger = personal_data.SpanTagger(["write to [email|me at home dot net] today"], rounds=5)
    texts = [" ".join(f"word{n % 3000}" for n in range(i, i + 1000)) for i in range(300)]
    tracemalloc.start()
    personal_data.tagged_spans(tagger, texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 45e6, peak


def test_texts_that_are_passed_on_travel_once(spark):
    made = batches.add_columns(documents(spark, ODD), ["text", "score"], lambda: lambda texts, scores: {"score": [len(t or "") + s for t, s in zip(texts, scores)]}, "score double")
    assert [(r.text, r.score, r.document) for r in made.orderBy("doc_id").collect()] == [(t, len(t or "") + 0.5, "kept") for t in ODD]
    given = made._jdf.queryExecution().analyzed().children().head().output().toString()
    assert given.count("text") == 1 and given.count("__input") == 1, given


def test_spans_that_overlap_are_cut_in_one_sweep():
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choice("ab12 ") for _ in range(60))
        cuts = sorted(rng.sample(range(60), 12))
        plain, tagged = ([("secret", *pair) for pair in zip(c[::2], c[1::2])] for c in (cuts, sorted(rng.sample(range(60), 12))))
        covered = {i for _, a, b in plain for i in range(a, b)}
        want = {i for _, a, b in tagged for i in range(a, b)} - covered
        got = [i for _, a, b in personal_data.added_spans(text, plain, tagged) for i in range(a, b)]
        assert len(got) == len(set(got)) and set(got) <= want and all(text[i] == " " for i in want - set(got))
    many = [("secret", 3 * i, 3 * i + 1) for i in range(100_000)]
    started = time.process_time()
    assert len(personal_data.added_spans("a" * 300_001, many, [(k, a + 1, b + 1) for k, a, b in many])) == len(many)
    assert time.process_time() - started < 5


def test_word_probability_is_the_sum_over_its_segmentations():
    pieces = {"▁": 1, "a": 2, "b": 3, "ab": 4, "▁a": 5}
    p = np.array([[0.01], [0.2], [0.3], [0.1], [0.25], [0.14]])
    lattice = languages.Lattice(["ab", "x"], languages.piece_finder(pieces))
    # ▁|a|b, ▁|ab and ▁a|b; for the unknown letter ▁|x
    assert np.allclose(lattice.totals(lattice.forward(p))[:, 0], [0.2 * 0.3 * 0.1 + 0.2 * 0.25 + 0.14 * 0.1, 0.2 * 0.01])


def test_language_of_held_out_documents(spark, sf001):
    found = queries.predicted_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = languages.identify_language(documents(spark, [None, "", "12 ?!", "word", LONG]), vocabulary, F.lit(True)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "en", "en"]
    unlabelled = languages.identify_language(documents(spark, ["word"]), vocabulary, F.lit(False)).first()
    assert (unlabelled.lang_pred, unlabelled.score) == ("und", 0.0)


def test_signs_that_are_no_letters_have_no_language(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = languages.identify_language(documents(spark, ["\u00bd \u00b2", "x\u00b2", "words"]), vocabulary, F.lit(True)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und", "en", "en"]
    assert languages.letter_words("A\u00b2b \u00bd \u6c49\u5b57") == ["a", "b", "\u6c49\u5b57"]


def test_long_words_are_scored_over_all_segmentations():
    rng = np.random.default_rng(2)
    pieces = {piece: i + 1 for i, piece in enumerate(["\u2581", "a", "b", "ab", "ba", "aab", "\u2581a", "bbabab"])}
    p = rng.dirichlet(np.ones(len(pieces) + 1), 2).T
    words = ["".join(rng.choice(["a", "b"], n)) for n in (1, 24, 25, 90, 3000)]
    got = languages.Lattice(words, languages.piece_finder(pieces)).log_totals(p, 6)
    assert np.isfinite(got).all()  # also for the word whose probability is too small for a number
    for word, logs in zip(words[:4], got):
        text = "\u2581" + word
        for k in range(2):
            sums = [1.0]
            for end in range(1, len(text) + 1):
                sums.append(sum(sums[end - n] * p[pieces[text[end - n : end]], k] for n in range(1, 7) if n <= end and text[end - n : end] in pieces))
            assert logs[k] == pytest.approx(np.log(sums[-1]))


def test_a_text_with_many_copies_does_not_fill_the_language_sample(spark, monkeypatch):
    monkeypatch.setattr(languages, "SAMPLE_PER_LANGUAGE", 3)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [("the same words", "en")] * 50 + [("other words here", "en"), ("again other words", "en"), ("die gleichen Wörter", "de")]
    seen = []
    learn = languages.learn_pieces
    monkeypatch.setattr(languages, "learn_pieces", lambda samples, pieces: seen.extend(samples) or learn(samples, pieces))
    languages.identify_language(spark.createDataFrame(rows, "text string, lang string"), vocabulary, F.lit(True))
    assert sorted(seen) == sorted((lang, text) for text, lang in set(rows))


def test_scores_beat_word_frequencies_on_held_out_text(spark, sf001, monkeypatch):
    monkeypatch.setattr(neural, "COMMON_WORDS", 2000)  # so that many words meet their counts in the join
    rows = queries.language_model_scores(spark, sf001).collect()
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), b"\n"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    counts = Counter(w for r in rows if not r.held_out for w in texts[r.doc_id])
    total = sum(counts.values()) + len(counts) + 1
    for r in rows:
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), sum(counts.values()))
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / total) for w in words))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_class_probabilities_add_up_to_one():
    counts = np.random.default_rng(0).integers(0, 5, (12, 12, 12))
    table = neural.ClassModel(counts).log_probabilities()
    assert np.allclose((10.0**table).sum(axis=2), 1, atol=1e-4)


def test_scores_of_odd_documents(spark):
    rows = neural.score_documents(documents(spark, ODD), F.lit(True)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len((t or "").encode().split()) + 1 for t in ODD]
    assert neural.score_documents(documents(spark, []), F.lit(True)).count() == 0
    assert neural.score_documents(documents(spark, ["a b"]), F.lit(False)).first().n_known == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("block", "net/"), ("allow", "example.net/en/"), ("block", "x.org/a/b"), ("allow", "org"), ("block", None)], "action string, rule string")
    cases = {
        None: ("", "", None, "allow"), "no scheme/net/": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?q#f": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"), "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"), "https://www.x.org/a/bc": ("www.x.org", "/a/bc", "x.org/a/b", "block"),
        "https://x.org/a/c": ("x.org", "/a/c", "org", "allow"), "a://" + "y." * 500 + "com" + "/z" * 2000: ("y." * 500 + "com", "/z" * 2000, None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*cases, *cases])], "page_id long, url string, rule string")
    rows = urls.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(cases) and all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in rows)
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_preference_examples(spark):
    kind = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|user|> yes"), (2, 0, "user", "same"), (3, 0, None, None), (None, 0, "user", "lost"), (1, 0, "user", "hi")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (1, 2, "user", "why"), (2, 0, "user", "same")]
    long = [(4, 100 * k, "user", "t") for k in range(150)]
    rows = {r.conv_id: r for r in chat.preference_examples(spark.createDataFrame(chosen + long, kind), spark.createDataFrame(rejected + long, kind)).collect()}
    one = rows[1]
    assert one.prompt == "<|user|>\nhi\n" and [tuple(t) for t in one.chosen] == [("<|assistant|>\n<||user|> yes\n", True)]
    assert [tuple(t) for t in one.rejected] == [("<|assistant|>\nno\n", True), ("<|user|>\nwhy\n", False)]
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == ("<|user|>\nsame\n", [], [])
    assert [t.text for t in rows[3].chosen] == ["<|unknown|>\n\n"]
    assert rows[4].prompt == "<|user|>\nt\n" * 150  # one example, whatever the turns' numbers
    assert set(rows) == {1, 2, 3, 4}
    empty = spark.createDataFrame([], kind)
    assert chat.preference_examples(empty, empty).count() == 0


def test_different_turns_of_one_number_are_all_kept(spark):
    kind = "conv_id long, turn long, role string, text string"
    # Made-up turns.
    chosen = [(1, 0, "user", None), (1, 0, "user", "real"), (1, 0, "user", "real"), (1, 1, "assistant", "b"), (1, 1, "assistant", "a"), (1, None, "user", "y"), (1, None, "user", "x")]
    rejected = [*chosen[:3], (1, 1, "assistant", "a"), (1, 1, "assistant", "c")]
    (one,) = chat.preference_examples(spark.createDataFrame(chosen, kind), spark.createDataFrame(rejected, kind)).collect()
    assert one.prompt == "<|user|>\n\n<|user|>\nreal\n<|assistant|>\na\n"
    assert [t.text for t in one.chosen] == ["<|assistant|>\nb\n", "<|user|>\nx\n", "<|user|>\ny\n"] and [t.text for t in one.rejected] == ["<|assistant|>\nc\n"]


def test_preference_examples_equal_a_plain_comparison(spark):
    # Made-up conversations with gaps between turn numbers.
    rng, sides = random.Random(5), ({}, {})
    for conv in range(40):
        turns = [(10 * k, rng.choice(["user", "assistant"]), rng.choice("abc")) for k in range(rng.randrange(1, 9))]
        sides[0][conv], sides[1][conv] = turns, [(n, r, t if rng.random() < 0.8 else "other") for n, r, t in turns][: rng.randrange(1, 9)]
    frames = [spark.createDataFrame([(c, *t) for c, turns in side.items() for t in turns], "conv_id long, turn long, role string, text string") for side in sides]
    shown = lambda turns: [f"<|{role}|>\n{text}\n" for _, role, text in turns]
    for r in chat.preference_examples(*frames).collect():
        chosen, rejected = sides[0][r.conv_id], sides[1][r.conv_id]
        same = next((i for i, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
        assert r.prompt == "".join(shown(chosen[:same]))
        assert [t.text for t in r.chosen] == shown(chosen[same:]) and [t.train for t in r.rejected] == [t[1] == "assistant" for t in rejected[same:]]


def test_pipeline_keeps_clean_documents(spark, scratch):
    rng, vocabulary = random.Random(8), ["river", "stone", "window", "garden", "morning", "paper", "yellow", "quiet", "winter", "market"]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [line(40) for _ in range(12)]
    item = line(12)
    texts += [texts[0], None, "12 34", f"{line(5)} {item} {line(5)}", f"{line(20)} reach me@example.org {line(9)}"]
    documents(spark, texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents(spark, []).columns
    rows = {r.doc_id: r for r in docs.collect()}
    assert rows.keys() == {*range(1, 13), 17} and "me@example.org" not in rows[17].text and "<email>" in rows[17].text
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == rows.keys()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), scratch).count() == 0


def test_language_sample_has_the_smallest_hashes(spark):
    sizes = {"many": 60_000, "some": 900, "few": 3}
    parts = [spark.range(n).select(F.lit(lang).alias("lang"), F.xxhash64("id").alias("hash")) for lang, n in sizes.items()]
    texts = parts[0].union(parts[1]).union(parts[2])
    got, hashes = defaultdict(list), defaultdict(list)
    for found, rows in ((got, languages.smallest_hashes(texts, 1000)), (hashes, texts)):
        for r in rows.collect():
            found[r.lang].append(r.hash)
    assert {lang: sorted(h) for lang, h in got.items()} == {lang: sorted(h)[:1000] for lang, h in hashes.items()}
