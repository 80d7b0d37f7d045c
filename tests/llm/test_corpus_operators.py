"""Corpus operators on small made-up rows, against brute force and round trips."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardlake.llm import (
    archive, chat, decontamination, extraction, fingerprints, language, neighbours, packing, urls,
)
from cardlake.llm.tables import store
from cardlake.sources import tables

DOCS = "doc_id long, text string"


def test_near_duplicates_link_through_chains(spark):
    values = [0, 0b1111, 0b11111111, (1 << 63) - 1, -1, 0x0F0F0F0F0F0F0F0F]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    groups = {v: {v} for v in values}
    for link in fingerprints.similar_fingerprints(frame).collect():
        joined = groups[link["u"]] | groups[link["v"]]
        groups.update(dict.fromkeys(joined, joined))
    assert {frozenset(g) for g in groups.values()} == {
        frozenset((0, 15, 255)), frozenset((-1, (1 << 63) - 1)), frozenset((0x0F0F0F0F0F0F0F0F,))
    }


def test_crowded_cells_give_the_same_groups(spark):
    """Variations of one fingerprint, as one template with varying fields gives them."""
    draw = random.Random(3)
    flipped = lambda v, n: v ^ sum(1 << b for b in draw.sample(range(63), n))
    values = sorted({flipped(0x0123456789ABCDEF, draw.randint(0, 7)) for _ in range(150)} | {draw.getrandbits(63) for _ in range(20)})
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")

    def groups(links):
        root = {v: v for v in values}
        for u, v in links:
            low, high = sorted((root[u], root[v]))
            root = {k: low if r == high else r for k, r in root.items()}
        return root

    want = groups((u, v) for u in values for v in values if u < v and (u ^ v).bit_count() <= 4)
    assert 20 < len(set(want.values())) < 150
    for crowded in (2, 60, 1000):
        assert groups(map(tuple, fingerprints.similar_fingerprints(frame, crowded_cell=crowded).collect())) == want


def test_near_duplicates_of_odd_documents(spark):
    rows = [(3, None), (1, " "), (2, "A b c d e"), (5, "a B c d\te"), (5, "a B c d\te"), (None, "z"), (9, "x" * 200_000)]
    got = fingerprints.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    groups = {r["doc_id"]: r["component_id"] for r in got}
    assert groups[3] == groups[1] == 1 and groups[5] == groups[2] == 2
    assert fingerprints.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Made-up texts under repeated and NULL ids."""
    rows = [
        (1, "a b c d e"), (1, "a b c d e"), (2, "A b c d e"), (2, "some other text of its own"),
        (None, "a b c d e"), (None, "no id at all here"), (None, "no id at all here"), (None, "nor has this one an id"),
    ]
    docs = store(spark.createDataFrame(rows, DOCS), "documents")
    got = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[3], rows[5], rows[7]], key=str)


def test_index_finds_every_phrase(spark):
    """Few distinct words and a repeated item, against a direct search."""
    draw = random.Random(3)
    say = lambda n: " ".join(draw.choice(["aa", "bb", "cc"]) for _ in range(n))
    items = [(1, say(6)), (2, say(3)), (3, None), (4, "Bb, cc!"), (4, "dd"), (None, say(5))]
    docs = [(i, say(draw.randint(0, 60))) for i in range(50)] + [(50, None), (51, "")]
    got = decontamination.match_benchmark(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), window=4,
        block_characters=20,
    ).collect()
    windows = []
    for item, text in items:
        words = decontamination.words_of(text)
        windows += [(item, words[k : k + 4]) for k in range(max(1, len(words) - 3)) if words]
    for row in got:
        words = decontamination.words_of(row["text"])
        hit, found = set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        assert row["n_hit"] == len(hit) and set(row["items"]) == found - {None}
        assert {w for a, b in row["spans"] for w in range(a, b)} == hit


def test_pieces_fill_sequences_without_gaps(spark):
    rows = [(i, "word " * (37 * i % 3000)) for i in range(60)] + [(60, None), (60, "again"), (None, "<|endoftext|>")]
    found = packing.pack_documents(spark.createDataFrame(rows, DOCS), packing.default_tokenizer()).collect()
    sequences, docs = {}, {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        docs.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert all(length == 2048 for parts in docs.values() for piece, _, length in parts if piece)


def test_byte_ranks_give_the_ids_of_the_tokenizer_file():
    import tiktoken
    from tokenizers import Tokenizer

    own = tiktoken.Encoding(
        "own", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=packing.load_ranks(packing.default_tokenizer()), special_tokens={}
    )
    public = Tokenizer.from_file(packing.default_tokenizer())
    public.encode_special_tokens = True
    for text in ("Hello  world\n\n it's 1234 über 漢字 \t x", "<|endoftext|>", "", "  a\r\nb"):
        assert own.encode_ordinary(text) == public.encode(text, add_special_tokens=False).ids


def test_added_tokens_and_long_space_get_the_ids_of_the_tokenizer_file(spark):
    """Made-up texts, with the tokenizer file's own settings."""
    from tokenizers import Tokenizer

    public = Tokenizer.from_file(packing.default_tokenizer())
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x" + " " * 1_000_000 + "y", "plain  text\n", " \n" * 99_999, ""]
    pieces = packing.cut_documents(
        spark.createDataFrame(list(enumerate(texts)), DOCS), packing.default_tokenizer(), capacity=1 << 21
    )
    got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in pieces.collect()}
    assert got == {i: [*public.encode(t, add_special_tokens=False).ids, packing.END_ID] for i, t in enumerate(texts)}
    assert got[1] == [50256, packing.END_ID]


def test_languages_of_held_out_texts(spark):
    words = {"en": ["the", "thing", "with", "other"], "de": ["der", "schön", "und", "nicht"]}
    draw = random.Random(1)
    say = lambda k: " ".join(draw.choice(words[k]) for _ in range(8))
    model = language.fit_languages(spark.createDataFrame([(say(k), k) for k in words for _ in range(60)] + [(None, "en"), ("x", None)], "text string, lang string"))
    rows = [(i, say(("en", "de")[i % 2])) for i in range(20)] + [(20, None), (21, "12 !"), (22, "")]
    got = language.predict_languages(spark.createDataFrame(rows, DOCS), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["en", "de"] * 10 + ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in got)
    nothing = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict("any text") == ("und", 0.0)


@pytest.mark.parametrize("text", ["", "<|im_end|>", "<\\|x", "<\\\\|<|<|", "plain\n<|line|>"])
def test_chat_texts_survive_formatting(text):
    assert chat.parse_turn(chat.render_turns([(text, text)])) == (text, text)


def test_spans_join_to_the_whole_output_and_rewrites_show():
    turns = [("assistant" if i % 2 else "user", f"<a{i}") for i in range(50)]
    spans = chat.TurnSpans(chat.render_turns)
    found = [spans.add(*turn) for turn in turns]
    assert "".join(f[0] for f in found) == chat.render_turns(turns)
    assert [f[0][f[1] : f[2]] for f in found] == [t for _, t in turns]
    only_last = chat.TurnSpans(lambda turns: "".join(t if i == len(turns) - 1 else "-" for i, (_, t) in enumerate(turns)))
    assert [only_last.add("user", t)[3] for t in ("x", "y")] == [False, True]


def test_long_conversations_give_the_spans_of_full_prefixes(spark):
    """Made-up turns; one template shortens what lies three turns back, one wants a user first."""
    def forgetful(turns):
        return "".join(text if i > len(turns) - 4 else "-" for i, (_, text) in enumerate(turns))

    def strict(turns):
        if any(role != ("user", "assistant")[i % 2] for i, (role, _) in enumerate(turns)):
            raise ValueError("roles must alternate, user first")
        return chat.render_turns(turns)

    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(41)]
    assert [s[3] for s in chat.conversation_spans(forgetful, turns)] == [i > 2 for i in range(41)]
    rows = [(c, i, *turn) for c in (1, 2) for i, turn in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = chat.format_conversations(frame, strict).orderBy("conv_id", "position").collect()
    assert "".join(r["formatted"] for r in got) == chat.render_turns(turns) * 2
    assert [r["formatted"][r["loss_start"] : r["loss_stop"]] for r in got] == [t if r == "assistant" else "" for r, t in turns] * 2


def test_main_text_leaves_page_furniture_out():
    page = (
        "<html><body class='with-sidebar'><nav>Home</nav><div class='cookie-notice'>We use <b>cookies</b></div>"
        "<article><header><h1>Title &amp; more</h1></header><p>First\n part<br>goes on<div class=ad>Buy</div><p>Second"
        "<script>'</p>'</script><ul><li>Item</ul></article><div id=comments><p>Nice</div><footer>End"
    )
    assert extraction.main_text(page) == "Title & more\n\nFirst part goes on\n\nSecond\n\nItem"
    assert extraction.main_text("<div>short</div><p>other") == "short\n\nother"
    assert extraction.main_text(None) == extraction.main_text("<p") == ""


@pytest.mark.parametrize("page", [
    "<div class='has-sidebar'><article><p>{}</article></div>",
    "<div id='content' class='ad-free'><p>{}</p></div><div class='ad'>Buy</div>",
    "<article><div class='comments-open'><p>{}</p></div><div id='comments'><article>Nice</article></div></article>",
    "<form><main>{}</main></form>",
    "<head><title>T</title><meta charset=utf-8><body><p>{}",
    "<title>T</title><p class='ad'>Buy<p>{}",
    "<ul><li class='ad'>Buy<li>{}</ul>",
])
def test_wrappers_do_not_take_the_article_with_them(page):
    text = "The whole article, which is a good deal longer than anything else on this page."
    assert extraction.main_text(page.format(text)) == text


def test_bodies_are_told_from_link_lists_and_notices():
    """Made-up pages, the first without article or main."""
    first, second = "A paragraph of some length. " * 8, "Another paragraph, with a link. " * 6
    links = "<div><ul>" + "<li><a href=/x>A link to some other page of this site</a></li>" * 9 + "</ul></div>"
    notice = "<div><div><p>All rights reserved.</p></div></div>"
    body = f"<div><div><p>{first}</p><h2>More</h2><div><p><a href=/y>Source</a></p></div><p>{second}</p></div></div>"
    assert extraction.main_text(links + body + links + notice) == "\n\n".join((first.strip(), "More", "Source", second.strip()))
    assert extraction.main_text(f"<article>{first}</article>{links}<article>Short news</article>") == f"{first.strip()}\n\nShort news"


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("b.org", "/", "block"), ("a.b.org", "/x", "allow")], "host string, path string, verdict string")
    rows = [(None,), ("no scheme",), ("http://B.org",), ("http://B.org/?q",), ("https://c.a.b.org/xy#z",), ("http://ab.org/x",)]
    got = urls.judge_urls(spark.createDataFrame(rows, "url string"), rules).collect()
    assert {r["url"]: (r["rule"], r["verdict"]) for r in got} == {
        None: (None, "allow"), "no scheme": (None, "allow"), "http://B.org": (None, "allow"),
        "http://B.org/?q": ("b.org/", "block"), "https://c.a.b.org/xy#z": ("a.b.org/x", "allow"), "http://ab.org/x": (None, "allow"),
    }


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-2, 3, (400, 4)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [0.0] * 4), (402, [1.0, None, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0, count=7).collect()
    usable = [i for i, v in enumerate(vectors) if v.any()]
    for query in (i for i in usable if i % 50 == 0):
        want = sorted((-(vectors[query] @ vectors[i]), i) for i in usable if i != query)[:7]
        assert [(-r["score"], r["vec_id"]) for r in sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])] == want


def test_archive_round_trip(spark, workdir):
    """Made-up payloads, with text that looks like a record and a repeated one."""
    long = b"WARC/1.1\r\n\r\nWARC/1.1" * 10
    payloads = [b"", None, long, b"small", long, b"small", b"\xff\x00" * 80]
    rows = [(i, "http://x/\r\n" if i else None, p, "GET /", "k: v" if i else None) for i, p in enumerate(payloads)]
    folder = f"{workdir}/warc"
    archive.write_archive(spark.createDataFrame(rows, "capture long, url string, payload binary, request string, metadata string"), folder)
    got = archive.assemble_transactions(archive.read_archive(spark, folder)).collect()
    assert len(got) == len(rows)
    for r in got:
        number = int(r["capture_uri"].split(":")[2])
        payload, answer = payloads[number] or b"", r["response"]
        assert (answer["payload_bytes"], answer["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert answer["refers_to"] == ("urn:capture:2:response" if number == 4 else None)
        assert (answer["payload"] is None) == (number == 4)
        assert (len(r["requests"]), len(r["metadata"])) == (1, int(number > 0))
