"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from venuelens.llm import (decontamination, encoding, exact_dedup, html_text, language_model, packing, quality, repeats, simhash,
                           token_counts, token_matrices)
from venuelens.llm.components import components

WORDS = "The river of stone, a light and Green fields it's über café 42 x9 don't end. naïve ΑΣ".split()
SCHEMA = "doc_id long, text string, text_sha256 string, id string, row int"


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "\n", "!!"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, repeated rows, nulls, empty, very long and odd texts."""
    rng = random.Random(5)
    base = [_text(rng, n) for n in (3, 30, 60, 200, 9000)]
    passage = _text(rng, 55)
    texts = [*base, base[1].upper(), base[3], base[3].replace("river", "lake", 1), f"{base[2]} {passage}", f"{passage} {base[1]}",
             None, "", " \n ", "a" * 50_000, "  two  spaces   here \n\n x ", "special <|endoftext|> inside <|ENDOFTEXT|>",
             "word " * 80, " odd　space\x1c é \U0001f600'salt"]
    found = [(k, t, "extra", None, k) for k, t in enumerate(texts)]
    return [*found, found[3], (None, base[1], None, "x", 1), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(name: str, texts: list) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_file(_tokenizer(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies_match_grouping_by_text(docs, rows, empty):
    groups = defaultdict(list)
    for r in rows:
        groups[_lower(r[1])].append(r[0])
    want = Counter((i, max((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.copy_groups(docs, salts=2).collect()) == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(_lower(r.text) for r in kept.collect()) == Counter(groups.keys())
    assert exact_dedup.copy_groups(empty).count() == exact_dedup.drop_copies(empty).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_the_library(docs, rows, empty, name):
    want = Counter((r[0], len((r[1] or "").encode()), len(ids)) for r, ids in zip(rows, _ids(name, [r[1] for r in rows])))
    assert Counter(map(tuple, token_counts.token_counts(docs, _tokenizer(name)).collect())) == want
    assert token_counts.token_counts(empty, _tokenizer(name)).count() == 0


def test_packed_pieces_hold_every_token_once(docs, rows, empty):
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), _tokenizer("word_bpe_49k.json"),
                                    end_id=1, width=256, slots=2).collect()
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    found, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        assert len(p.token_ids) == 4 * p.length
        found[p.doc_id][p.start] = np.frombuffer(p.token_ids, "<u4").tolist()
        sequences[p.sequence_id][p.offset] = p.length
    for (doc, _), ids in zip(texts.items(), _ids("word_bpe_49k.json", list(texts.values()))):
        assert sum((part for _, part in sorted(found[doc].items())), []) == [*ids, 1]
    for parts in sequences.values():
        assert all(offset == sum(n for o, n in parts.items() if o < offset) for offset in parts)
        assert sum(parts.values()) <= 256
    assert packing.pack_documents(empty, _tokenizer("word_bpe_49k.json"), end_id=1).count() == 0


def test_token_matrices_give_the_documents_back(docs, rows):
    one_each = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = defaultdict(dict)
    for m in token_matrices.token_matrices(one_each, _tokenizer("word_bpe_49k.json"), 49407, width=128, height=3).collect():
        ids = np.frombuffer(m.token_ids, f"<u{m.id_bytes}").reshape(m.n_rows, 128)
        places = np.frombuffer(m.position_ids, "<u4").reshape(m.n_rows, 128)
        for k in range(m.n_rows):
            for a, b, doc, start in zip([0, *m.segment_ends[k]], m.segment_ends[k], m.segment_docs[k], m.segment_starts[k]):
                found[doc][start] = ids[k, a:b].tolist()
                assert places[k, a:b].tolist() == list(range(b - a))
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    for doc, ids in zip(texts, _ids("word_bpe_49k.json", list(texts.values()))):
        assert sum((part for _, part in sorted(found[doc].items())), []) == [*ids, 49407]


def test_best_fit_takes_the_fullest_row_with_room():
    assert token_matrices.best_fit_decreasing([5, 7, 3, 2, 3], 10) == [[1, 2], [0, 4, 3]]


def _groups(n: int, pairs) -> list[int]:
    group = list(range(n))
    for a, b in pairs:
        a, b = group[a], group[b]
        group = [min(a, b) if g in (a, b) else g for g in group]
    return group


@pytest.mark.parametrize("tile", [4096, 3])
def test_fingerprint_links_connect_what_all_pairs_connect(spark, tile):
    rng, values = random.Random(3), {0}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            values.add(value)
            value ^= sum(1 << k for k in rng.sample(range(64), rng.randint(1, 5)))
    values = sorted(values)
    place = {v: k for k, v in enumerate(values)}
    want = _groups(len(values), [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 3])
    frame = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "bits long")
    found = [(place[a % (1 << 64)], place[b % (1 << 64)]) for a, b in simhash.links(frame, 3, tile).collect()]
    assert _groups(len(values), found) == want


def test_near_copies_share_a_group_and_one_stays(docs, empty):
    groups = {r.doc_id: r for r in simhash.near_copy_groups(docs).collect()}
    assert groups[3].component_id == groups[6].component_id == 3
    assert groups[10].fingerprint == groups[12].fingerprint == "0" * 16
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in groups.values()})
    assert simhash.near_copy_groups(empty).count() == simhash.drop_near_copies(empty).count() == 0


def test_unlike_documents_with_one_id_both_stay(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(str(rng.random()) for _ in range(80)) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (1, b), (2, b), (3, c), (1, a), (None, c)], "doc_id long, text string")
    assert Counter(map(tuple, simhash.drop_near_copies(docs).collect())) == Counter([(1, a), (1, b), (3, c)])


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_contamination_equals_comparing_every_window(spark, docs, rows, empty):
    items = [(1, " ".join(rows[3][1].split()[20:40])), (10, "Word word"), (2, None), (None, "two spaces"), (1, "absent words only")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    want = Counter()
    for r in rows:
        text, hit, found = words(r[1]), set(), set()
        for item, asked in items:
            asked = words(asked)
            for window in {tuple(asked[k:k + 13]) for k in range(max(1, len(asked) - 12))} - {()}:
                for at in range(len(text) - len(window) + 1):
                    if tuple(text[at:at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found |= {str(item)} if item is not None else set()
        want[r[0], len(text), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(text)] += 1
    for block in (100_000, 4):
        got = decontamination.contamination(docs, benchmark, block=block).collect()
        assert Counter((r[0], r[1], r[2], tuple(r[3]), r[4]) for r in got) == want
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(k[0] for k in want.elements() if not k[4])
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_words_of_a_document_are_found_about_as_fast_as_spaces(spark):
    line = F.concat(F.lit("considerable differences "), F.col("id").cast("string"), F.lit(" "))
    texts = spark.range(0, 800, 1, 4).select(F.repeat(line, 1000).alias("text"))

    def seconds(words):
        taken = []
        for _ in range(4):
            start = time.perf_counter()
            assert texts.agg(F.sum(F.size(F.array_remove(words, "")))).first()[0] == 800 * 3000
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(decontamination._words(F.col("text"))) < 4 * seconds(F.split("text", " "))


def test_every_ascii_sign_separates_words(spark):
    texts = spark.range(128).select(F.concat(F.lit("Aé"), F.char("id"), F.lit("b")).alias("text"), "id")
    benchmark = spark.createDataFrame([(1, "none of these")], "item_id long, text string")
    found = decontamination.contamination(texts, benchmark, id_col="id").collect()
    assert {r.id for r in found if r.n_words == 1} == {c for c in range(128) if chr(c).isalnum()}


def test_repeated_windows_are_removed_exactly(docs, rows, empty):
    split = [(r[1] or "").encode().split() for r in rows]
    seen = Counter(tuple(w[k:k + 35]) for w in split for k in range(len(w) - 34))
    want = Counter()
    for r, w in zip(rows, split):
        gone = {at for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for at in range(k, k + 35)}
        want[r[0], len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    assert Counter(map(tuple, repeats.drop_repeats(docs).collect())) == want
    assert repeats.drop_repeats(empty).count() == 0


def test_page_text_is_the_article_only():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home page</a></nav>
        <div class="sidebar">one two three four</div><main><h1>Head &amp; line</h1><p>Real <b>te</b>xt
        here.<p>Second</p><form>Mail me</form><div id="comments"><p>first! great post</p></div></main>
        <aside>see also</aside><footer>c</footer></body></html>"""
    assert html_text.main_text(page, {}) == "Head & line\nReal text here.\nSecond"
    assert [html_text.main_text(p, {}) for p in ("", "<", "a < b <i>c</i>", "<p>a<p>b", "<nav>x</nav>")] == ["", "<", "a < b c", "a\nb", ""]


def test_names_around_an_article_do_not_hide_it():
    page = """<body class="search no-sidebar"><div class="has-sidebar"><article class="post comment-open"><p>Good words</p>
        <div class="share">tell all</div><div class="comment-list">first</div></article></div></body>"""
    assert html_text.main_text(page, {}) == "Good words"
    inside = '<div class="widget"><article><p>Good words</p><div class="share">tell all</div></article></div>'
    found = html_text.container_words(inside)
    assert found == {("div widget", True): 4, ("article", True): 2}
    assert html_text.main_text(inside, {}) == ""
    assert html_text.main_text(inside, {"div widget": 1.0}) == "Good words"


def test_rare_containers_keep_their_learned_weight(spark):
    menu = " ".join(["link"] * 60)
    rows = [(k, "u", f'<div class="{name}">{menu}</div><article>{"Good words " * 50}</article>') for k, name in enumerate(["abc", "def", "ghi"])]
    rows += [(9, "u", '<div class="ghi">link</div><p>Plain text</p>'), (10, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = {**dict.fromkeys(range(3), " ".join(["Good words"] * 50)), 9: "Plain text", 10: ""}
    for most in (1, 5000):
        assert {r.page_id: r.text for r in html_text.extract_text(pages, most=most).collect()} == want


def test_pages_with_odd_rows(spark):
    rows = [(1, "u", "<article><p>Good words</p></article>", "x"), (1, "u", None, "x"), (None, None, "", None)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert Counter(map(tuple, found.collect())) == Counter([(1, "u", "Good words"), (1, "u", ""), (None, None, "")])


def test_quality_agrees_with_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "quality")
    judged = quality.quality_scores(docs).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in judged.collect()}
    assert kept[1] > 0.98 and kept[0] < 0.15


def test_labellers_abstain_on_texts_too_short_to_measure():
    """The first text is deliberately corrupted, made up for the test."""
    assert quality.votes("That*** atly.###") == quality.votes("") == "000000"
    assert quality.votes("plain words about a river and the old bridge that crosses it") == "+++++0"
    assert np.isfinite(quality.features("That*** atly.###")).all()


def test_quality_of_odd_rows(docs, empty):
    assert quality.quality_scores(docs).count() == docs.count()
    assert quality.drop_low_quality(docs).columns == docs.columns
    assert quality.quality_scores(empty).count() == quality.drop_low_quality(empty).count() == 0


def test_base_score_counts_words_and_the_model_beats_it(spark, data_root, docs, rows, empty):
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    tokens = [[*(r[1] or "").encode().lower().split(), None] for r in rows]
    out = [r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 1 for r in rows]
    seen = Counter(w for t, o in zip(tokens, out) if not o for w in t)
    total = sum(seen.values())
    want = Counter((r[0], o, len(t), sum(w in seen for w in t), total,
                    round(sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in t), 3))
                   for r, t, o in zip(rows, tokens, out))
    got = language_model.score_texts(docs, held).collect()
    assert Counter((*r[:5], round(r.base_score, 3)) for r in got) == want
    assert language_model.score_texts(empty, held).count() == 0
    corpus = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    sums = language_model.score_texts(corpus, held).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_a_word_is_likelier_after_words_it_has_followed(spark):
    """Both endings are of one class and equally common, so only their pairs tell them apart."""
    texts = ["red old baking", "blue new making"] * 30 + ["red old baking", "red old making"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    score = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") >= 60).collect()}
    a, even = language_model.SMOOTHING, 30.5 / 61.5
    seen, unseen = ((n + a * (n + a * even) / (30 + a)) / (30 + a) for n in (30, 0))
    assert score[60] - score[61] == pytest.approx(np.log10(seen / unseen), abs=1e-5)


def test_words_travel_as_small_numbers():
    """Long codes of rare words go once for each word, and frequent words without their class."""
    frequent = [b"w%d" % k for k in range(5000)]
    codes = language_model.WordCodes(frequent)
    ranked = np.array([0, *map(codes.__getitem__, frequent)])
    drawn = np.random.default_rng(1).zipf(1.2, 200_000) % 8000
    code = np.array([codes[b"w%d" % k] if k else 0 for k in drawn])
    packed = language_model.packed_codes(code, ranked)
    assert (language_model.unpacked_codes(*packed, ranked) == code).all()
    assert sum(map(len, packed)) < 0.7 * len(language_model._packed(code))
    nothing = np.zeros(1, np.int64)
    assert (language_model.unpacked_codes(*language_model.packed_codes(nothing, ranked), ranked) == nothing).all()


@pytest.mark.parametrize("page, text", [
    (f"<article><p>{'lead ' * 25}</p><div class=advert>{'buy ' * 300}</div><p>The end.</p></article>", f"{'lead ' * 25}".strip() + "\nThe end."),
    ("<body><p class='share'>Share this<p>Real text<ul><li class=share>Tell<li>An item</ul>", "Real text\nAn item"),
    ("<article>Before <svg class='i'/> between <svg><title>x</title></svg> after</article>", "Before between after"),
    ("<article>Whole text</article><script>var code = 1;", "Whole text"),
    ("<main><table><tr><td>One<td class=sidebar>no<tr><td>Two</table>Three</main>", "One\nTwo\nThree")],
    ids=["long advert", "implied ends", "empty drawing", "open script", "cells"])
def test_article_stays_whole(page, text):
    assert html_text.main_text(page, {}) == text


def test_extracting_from_an_empty_table(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_words_ending_in_letters_that_lower_case_makes_two():
    name, texts = "word_bpe_49k.json", ["Kısa İ. son", "İ!", "Aİ... bİ,", "ß. ŉ! ǰ? ΐ."]
    encoder = encoding.PieceEncoder(encoding.read_tokenizer(_tokenizer(name)))
    assert [np.frombuffer(encoder.ids(t), "<u4").tolist() for t in texts] == _ids(name, texts)
