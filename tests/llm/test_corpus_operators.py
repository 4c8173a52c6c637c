"""Corpus operators on small rows, against brute force or exact round trips.

All texts, pages and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from fleetpulse.llm import (
    backoff_scores,
    contamination,
    main_text,
    packing,
    perplexity_filter,
    quality_rules,
    repeated_spans,
    secret_scan,
    shared,
    simhash,
    toxicity,
)
from fleetpulse.llm.format_automaton import FormatAutomaton
from fleetpulse.llm.recurrent import GatedNetwork, word_features

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ba", "re", "to", "mi", "lun", "kas", "per", "do"]


def sentence(draw: random.Random, n: int = 12) -> str:
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def prose(seed: int, sentences: int = 12) -> str:
    draw = random.Random(seed)
    return " ".join(f"The {sentence(draw)} And of the {sentence(draw)}" for _ in range(sentences))


# Odd rows every operator must take: nulls, empties, ties, repeats, a very long text.
ODD = [
    (None, "no id at all", "en", "a", 12),
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t ", "en", "a", 4),
    (4, prose(1), "en", "a", 1),
    (4, prose(1), "en", "a", 1),
    (5, prose(1), "de", "b", 1),
    (6, "word " * 20_000, "en", "a", 100_000),
    (7, "é ß  x 😀 <|endoftext|> \\x00", "fr", "c", 1),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_quality_measures_match_plain_python(spark, odd):
    texts = [r[1] for r in ODD] + [prose(3) + " " + prose(3), "a b c d e f g h " * 2, "a\na\n \nb\na"]
    got = quality_rules.judge_quality(frame(spark, texts)).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.split()]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_repeat_words == len(covered)
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert row.base_failed == failed and not (failed and row.kept)
        if " " not in text:
            assert row.n_dup_lines == len(lines) - len(set(lines))


def test_quality_filter_keeps_prose_and_columns(spark):
    docs = frame(spark, [prose(1), "### $$$ " * 40, "short", None]).withColumn("_w", quality_rules.F.lit(1))
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [0]


def brute_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    base = prose(5, 30)
    texts = [r[1] for r in ODD] + [base, *(base + f" extra{i}" for i in range(12)), *map(prose, range(6))]
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            group[a] = min(group[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 2)
    got = simhash.near_duplicate_groups(frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.fp % 2**64, r.component_id) for r in got) == list(
        zip(range(len(texts)), prints, group)
    )


def test_close_pairs_meet_exactly_once(spark):
    draw = random.Random(2)
    base = [draw.getrandbits(64) for _ in range(4)]
    prints = {b ^ (1 << i) ^ (1 << j) for b in base for i, j in [(0, 0), (0, 1), (1, 2), (5, 40), (63, 62)]}
    prints = sorted(prints | {0, 1, 3, 2**64 - 1})
    rows = [(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)]
    got = simhash.close_pairs(spark.createDataFrame(rows, "id long, fp long")).collect()
    want = [(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints))
            if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert sorted(map(tuple, got)) == want


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 3), (3, 5)]
    got = shared.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    found = {r.node: r.component for r in got}
    assert len(found) == len(got)
    assert all(found[i] == 10 for i in range(10, 61)) and all(found[i] == 100 for i in range(100, 140))
    assert found[5] == found[3] == 3 and 7 not in found


def brute_tiles(a, b, least):
    used_a, used_b, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while (i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]
                       and i + n not in used_a and j + n not in used_b):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered
        used_a |= set(range(i, i + n))
        used_b |= set(range(j, j + n))
        covered += n


def test_tiling_matches_brute_force():
    for seed in range(60):
        draw = random.Random(seed)
        ids = [draw.getrandbits(63) | 1 << 50 for _ in range(draw.choice([2, 4, 30]))]
        a, b = ([draw.choice(ids) for _ in range(draw.randint(1, 25))] for _ in range(2))
        b = b[:5] + a[8:] + b[5:] + a[:8]
        assert contamination.tile(np.array(a, np.uint64), np.array(b, np.uint64), 3) == brute_tiles(a, b, 3)


def test_contamination_finds_reordered_passages(spark, odd, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 30)  # several blocks
    items = [(i, sentence(random.Random(i + 50), 30)) for i in range(4)] + [(9, None), (10, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    half = items[2][1].split()
    texts = [
        prose(1) + " " + items[0][1], " ".join(half[15:] + ["between"] + half[:15]),
        " ".join(items[1][1].split()[:6]), prose(2), None, "too short",
    ]
    docs = frame(spark, texts)
    assert [r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()] == [2, 3, 4, 5]
    leaks = docs.select(contamination.leaked_items(benchmark).alias("x")).collect()
    assert [[y.item_id for y in r.x] for r in leaks] == [[0], [2], [], [], [], []]
    assert contamination.drop_contaminated(odd, benchmark.limit(0)).count() == len(ODD)


def test_secret_spans_and_redaction(spark):
    token = "0123456789abcdef" * 2
    texts = [
        f'x API_KEY = "{token}" y', "AKIA" + "Q7" * 8 + " AKIASHORT", "password: short", None, "",
        f"é {token}", "ſecret = abcdefghijklmnop",
    ]
    docs = frame(spark, texts)
    rows = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs, None).collect()}
    assert [tuple(s) for s in rows[0]] == [("assign", 2, 45), ("hex", 13, 45)]
    assert [tuple(s) for s in rows[1]] == [("access", 0, 20)]
    assert [tuple(s) for s in rows[5]] == [("hex", 2, 34)]
    assert not rows[2] and not rows[3] and not rows[4] and not rows[6]
    clean = secret_scan.redact_secrets(docs).collect()
    assert clean[0].text == 'x [secret]" y' and clean[0].n_chars == len(clean[0].text)
    assert clean[2].text == texts[2] and clean[3].text is None and clean[4].text == ""


def test_automaton_learns_a_format():
    draw = random.Random(1)
    make = lambda: "tk_" + "".join(draw.choices("ABCDEFGHIJ0123456789", k=20))
    learned = FormatAutomaton([make() for _ in range(300)])
    assert sum(learned.accepts(make()) for _ in range(100)) > 90
    assert not any(map(learned.accepts, ["ab_ABC0123456789ABCDEF0", "thequickbrownfoxjumps", ""]))


def test_learned_format_adds_spans(spark):
    draw = random.Random(4)
    make = lambda: "".join(draw.choices("ABCDEFGHIJ0123456789", k=24))
    docs = frame(spark, [f"token={make()}" for _ in range(80)] + [f"bare {make()} here", "Unremarkable-words-2"])
    formats = secret_scan.learn_formats(secret_scan.sample_tokens(docs))
    rows = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs, formats).collect()}
    assert [tuple(s) for s in rows[80]] == [("format", 5, 29)] and rows[81] == []


def test_patterns_never_overfill():
    for seed in range(40):
        draw = random.Random(seed)
        size = draw.choice([8, 30, 64])
        lengths = {draw.randint(1, size): draw.randint(1, 50) for _ in range(draw.randint(1, size))}
        used: Counter = Counter()
        for pattern, times in packing.plan_patterns(lengths, size):
            assert times > 0 and sum(x * k for x, k in pattern.items()) <= size
            for x, k in pattern.items():
                used[x] += k * times
        assert used == Counter(lengths)
    assert sum(n for _, n in packing.plan_patterns({5: 10, 3: 10, 2: 10}, 10)) == 10


def test_packing_round_trip(spark, odd):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(odd, sequence=64).collect()
    places: dict[int, list] = {}
    for r in rows:
        assert r.length == len(r.ids) and (r.length == 64 or r.piece == 0)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    for doc_id in (1, 2, 3, 5, 6, 7):
        text = next(t for i, t, *_ in ODD if i == doc_id) or ""
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        want = tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_TOKEN]
        assert [x for r in own for x in r.ids] == want


def test_repeated_passages_stay_once(spark, odd):
    passage = prose(77, 3)
    texts = [prose(1), f"{prose(2)}\n{passage}\n{prose(3)}", f"{prose(4)}\n{passage}\n{prose(5)}", passage + " " + passage]
    rows = {r.doc_id: r for r in repeated_spans.remove_repeats(frame(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[1].text == texts[1]
    assert rows[2].text.split() == (prose(4) + " " + prose(5)).split() and rows[2].first_seen_in == [1]
    assert rows[3].text == ""
    assert "".join(repeated_spans.sentences(texts[1])) == texts[1]
    got = repeated_spans.remove_repeats(odd)
    assert got.count() == len(ODD)
    assert {r.text for r in got.filter("doc_id = 4").collect()} == {prose(1)}


def test_passages_cut_inside_a_sentence_are_removed(spark):
    draw = random.Random(8)
    words = lambda n: sentence(draw, n).lower().strip(".")
    passage = words(90)
    texts = [f"{words(9)} {passage} {words(7)}.", f"{words(30)} {passage} {words(25)}.", "and " * 90, "or and " + "and " * 90]
    rows = {r.doc_id: r.text for r in repeated_spans.remove_repeats(frame(spark, texts)).collect()}
    assert "".join(repeated_spans.text_parts(texts[1])) == texts[1]
    assert rows[0] == texts[0]
    kept = rows[1].split()
    assert kept[:20] == texts[1].split()[:20] and 55 <= len(kept) <= 90
    assert len(rows[3].split()) < 45


def test_toxicity_learns_a_word(spark, monkeypatch, odd):
    monkeypatch.setattr(toxicity, "ROUNDS", 3)
    texts = [prose(i, 4) for i in range(240)]
    toxic = np.arange(240) % 3 == 0
    texts = [t.replace(".", " vilething.", 2) if x else t for t, x in zip(texts, toxic)]
    scorer = toxicity.train_scorer(texts[:180], toxic[:180], 1 / 3)
    scores = scorer.scores(texts[180:])
    assert np.mean((scores >= toxicity.THRESHOLD) == toxic[180:]) >= 0.9
    got = toxicity.score_toxicity(odd, scorer).collect()
    assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)
    late = "calm " * 5_000 + texts[0]
    assert scorer.scores([late])[0] > 0.3  # the end of a long text counts


def test_network_gradients_are_exact():
    network = GatedNetwork(size=3, inputs=4)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    windows = np.array([[1, 2, 3, 0], [2, 2, 0, 0], [0, 0, 0, 0]], np.int32)
    features, target = [word_features(w) for w in ("ab", "cde", "fghij")], np.array([1.0, 0, 1])

    def loss():
        logits = network.logits(windows, network.inputs(features))
        return float(np.mean(np.log1p(np.exp(logits)) - target * logits))

    for name, gradient in network.gradients(windows, features, target).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value, step = network.p[name][at], 3e-3
        network.p[name][at] = value + step
        up = loss()
        network.p[name][at] = value - step
        down = loss()
        network.p[name][at] = value
        assert gradient[at] == pytest.approx((up - down) / 2 / step, rel=2e-2)


def test_main_text_leaves_out_side_boxes(spark):
    html = (
        '<html><head><title>T</title><script>var p="</p>";</script></head><body><div class="cookie notice">'
        "Cookies!</div><nav><ul><li><a href=/>Home</a></li></ul></nav><main><h1>A &amp; B</h1><p>First\n  para"
        "<p>Se<b>co</b>nd<br>line.</p><aside>Buy</aside><form><label>Mail</label></form></main>"
        '<section class="comments"><p>Nice one, I liked it a lot.</p></section><footer>&copy; us</footer>'
    )
    pages = [(1, "u", html), (2, None, None), (3, "v", ""), (4, "w", html), (None, "x", "<p>Only this.")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = main_text.extract_main_text(pages, main_text.fit_pages(pages)).collect()
    assert [r.text for r in rows] == ["A & B First para Second line.", "", "", "A & B First para Second line.", "Only this."]
    assert all(r.n_chars == len(r.text) for r in rows)


def test_main_text_on_unseen_layouts():
    field = main_text.train_field([prose(i, 3) for i in range(20)])
    draw, exact = random.Random(99), 0
    for _ in range(100):
        html, labels = main_text.labelled_page([prose(i, 3) for i in range(30, 50)], draw)
        blocks = main_text.read_blocks(html, (), lambda parent, tokens: ())
        want = " ".join(text for (_, text, _), label in zip(blocks, labels) if label)
        exact += main_text.main_text(html, field) == want
    assert exact >= 95


def test_backoff_scores_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(backoff_scores, "BLOCK_WORDS", 50)  # several blocks share their counts
    texts = [prose(i, 2) for i in range(6)] + [prose(1, 2), None, "", "one", "zq xv zq xv kj"]
    words = [["<s>", *re.findall(r"\w+", (t or "").lower())] for t in texts]
    order = backoff_scores.ORDER

    def count(documents):
        return Counter(
            tuple(ws[i - k : i]) for ws in documents for k in range(1, order + 1) for i in range(k, len(ws) + 1)
        )

    def score(ws, i, counts, total):
        """Of the word at ``i``, with the context cut until the n-gram has a count."""
        cost = 1.0
        for k in range(min(order, i + 1), 1, -1):
            gram = tuple(ws[i + 1 - k : i + 1])
            if counts[gram]:
                return math.log(cost * counts[gram] / counts[gram[:-1]])
            cost *= 0.4
        return math.log(cost * (counts[ws[i],] or 0.4) / total)

    rows = {r.doc_id: r for r in backoff_scores.score_documents(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, ws in enumerate(words):
        places = range(1, len(ws))
        assert rows[i].n_words == len(places)
        if not places:
            assert rows[i].log_score is rows[i].mean_log_score is rows[i].mean_log_score_elsewhere is None
            continue
        for documents, got in (
            (words, rows[i].mean_log_score), (words[:i] + words[i + 1 :], rows[i].mean_log_score_elsewhere)
        ):
            counts, total = count(documents), sum(len(x) - 1 for x in documents)
            assert got == pytest.approx(sum(score(ws, p, counts, total) for p in places) / len(places))
        assert rows[i].log_score == pytest.approx(rows[i].mean_log_score * len(places))
    # Garbled words, made up here, score worst where only other documents count.
    assert min((r for r in rows.values() if r.n_words > 1), key=lambda r: r.mean_log_score_elsewhere).doc_id == 10


def test_ngram_hashes_take_less_than_five_bytes_each():
    draw = np.random.default_rng(1)
    words = np.unique(draw.integers(0, 2**63, 20_000).astype(np.uint64))
    places = draw.integers(0, len(words), 300_000).astype(np.uint32)
    pack = backoff_scores._pack
    grams, fits = backoff_scores._grams(pack(words), pack(places), np.array([len(places)]))
    grams = np.unique(grams[fits])
    assert len(grams) > 600_000
    assert len(pack(np.diff(grams, prepend=np.uint64(0)))) < 5 * len(grams)


def test_perplexity_model_sums_to_one_and_separates(spark, odd):
    texts = [prose(i, 2) for i in range(30)] + ["XQ#Z JJ#KW " * 30]
    docs = frame(spark, texts)
    model = perplexity_filter.train_kneser_ney(docs.filter("doc_id < 20").select("text"))
    known = {g[-1] for g in model.grams}
    for context in ("\x02", "\x02b", "lun", "zz"):
        total = 0.0
        for c in [*known, "一"]:
            gram, log = context + c, 0.0
            while gram and gram not in model.grams:
                log += model.contexts.get(gram[:-1], 0.0)
                gram = gram[1:]
            log += model.grams[gram] if gram else -math.log(perplexity_filter.CHARACTERS)
            total += math.exp(log) * (1 if c in known else perplexity_filter.CHARACTERS - len(known))
        assert total == pytest.approx(1)
    rows = perplexity_filter.judge_perplexity(docs, docs.filter("doc_id < 30")).collect()
    assert {r.doc_id for r in rows if not r.kept} == {30}
    assert perplexity_filter.judge_perplexity(odd, docs.select("doc_id").limit(0)).count() == len(ODD)


def test_every_trusted_document_teaches_whatever_its_length(spark):
    docs = frame(spark, [prose(i, 200) for i in range(12)] + ["XQ#Z JJ#KW " * 30])
    assert docs.filter("doc_id < 12 and length(text) <= 20000").isEmpty()
    rows = perplexity_filter.judge_perplexity(docs, docs.filter("doc_id < 12")).collect()
    assert all(r.perplexity is not None for r in rows)
    assert {r.doc_id for r in rows if not r.kept} == {12}


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    clean = [prose(i, 6) for i in range(8)]
    leak = sentence(random.Random(500), 40)
    texts = clean + [clean[0] + " also", "$$$ ### " * 50, prose(60, 6) + " " + leak, None, ""]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.doc_id for r in packed.collect()}
    assert found - {8} == set(range(8))


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, odd, empty, tmp_path, name):
    spark.createDataFrame([(0, "a b c d e f g")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    for docs in (odd, empty):
        out = stage(spark, docs, str(tmp_path))
        rows = out.collect()
        assert bool(rows) or docs is empty or name == "quality_rules"
        assert name == "packing" or out.columns == docs.columns


def test_other_operators_take_empty_tables(spark, empty):
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert repeated_spans.remove_repeats(empty).count() == 0
    assert backoff_scores.score_documents(empty).count() == 0
    assert perplexity_filter.judge_perplexity(empty, empty).count() == 0
    labelled = empty.select("doc_id", "text").withColumn("toxic", quality_rules.F.lit(1))
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(labelled)).count() == 0
    pages = empty.selectExpr("doc_id page_id", "source url", "text html")
    assert main_text.extract_main_text(pages, main_text.fit_pages(pages)).count() == 0


def test_digest_lists_spans(spark, tmp_path):
    token = "0123456789abcdef"
    frame(spark, [f"{token} token={token}", None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    want = "hex:0:16,assign:17:39,hex:23:39"
    assert rows[0].spans == want and rows[0].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert rows[1].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[1].n_hex == 0


def test_fingerprint_grid_is_never_broadcast(spark):
    """The grid holds many times the rows of its input, whatever the size estimates say."""
    rows = shared.save_shared(spark.range(50).selectExpr("id", "id * 7 fp"), "few-fingerprints")
    plan = simhash.close_pairs(rows)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
