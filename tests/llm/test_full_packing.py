"""First-fit-decreasing packing: every token once, no padding."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from cardlake.llm import firstfit

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sequences_are_full_and_hold_every_token_once(spark):
    """Made-up texts with NULLs, repeated rows, control strings, odd spaces and one very long text."""
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["Sun", "rain,", "don't", "É́t", "İx", "12"]) for _ in range(draw.randint(0, 60))) for _ in range(80)]
    texts += [None, "", " \n\t  ", "x<|endoftext|>y a\x1cb\u0085c", "same", "same", "long word " * 3000]
    rows = [(None if i == 7 else i % 80, text, "kept") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string")
    packed = firstfit.pack_whole_documents(docs, TOKENIZER, capacity=64, group_tokens=500).collect()

    sequences = {}
    for row in packed:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0

    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = sorted((doc or -1, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]) for doc, text, _ in rows)
    of_document = {}
    for row in packed:
        of_document.setdefault((row["doc_id"] or -1, row["doc_tokens"]), []).append(row)
    got_tokens = sorted((d, n, sum(r["length"] for r in rs)) for (d, n), rs in of_document.items())
    sizes = {}
    for doc, ids in want:
        sizes[doc, len(ids)] = sizes.get((doc, len(ids)), 0) + len(ids)
    assert got_tokens == sorted((d, n, total) for (d, n), total in sizes.items())
    for doc, ids in want:
        if sizes[doc, len(ids)] == len(ids):
            pieces = sorted(of_document[doc, len(ids)], key=lambda r: r["start"])
            assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist() == ids


def test_first_fit_decreasing_takes_the_first_gap_and_cuts_last():
    assert list(firstfit.first_fit_decreasing([3, 6, 5, 2], 8)) == [
        (1, 0, 6, 0, 0), (2, 0, 5, 1, 0), (0, 0, 3, 1, 5), (3, 0, 2, 0, 6),
    ]
    assert [p[:3] for p in firstfit.first_fit_decreasing([6, 6, 4], 8)] == [(0, 0, 6), (1, 0, 6), (2, 0, 2), (2, 2, 2)]
    assert list(firstfit.first_fit_decreasing([], 8)) == []


def test_no_documents_give_no_pieces(spark):
    assert firstfit.pack_whole_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


def test_words_have_the_ids_of_the_tokenizer():
    """Random strings of letters, marks, digits and control strings."""
    draw = random.Random(9)
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    encode, tokenizer = firstfit.word_encoder(definition), Tokenizer.from_str(definition)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "etaonis", "aeT.,!'", "it's_-9", "éüß ñÉ ", "a\t\n 　b'", "ΑΣσς İ ﬁ"]
    for _ in range(4000):
        text = "".join(draw.choice(draw.choice(alphabets)) if draw.random() < 0.1 else draw.choice(alphabets[draw.randint(0, 1)])
                       for _ in range(draw.randint(1, 12)))
        text = draw.choice([text, text.upper(), f"{text}, <|endoftext|>{text}", "".join(draw.choices(draw.choice(alphabets), k=9))])
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
