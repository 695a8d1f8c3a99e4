import os
import random
import struct

import pytest
import sentencepiece

from made_up import words
from prismark.llm.piece_encoding import decode, decode_ids, encode, encode_texts, read_pieces

ODD = ["", " ", "  a  b ", "▁x ▁", "日本語 é\n\t\x00", "x" * 3000, "﷐?", "á 😀", "  "]


def field(number, value):
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        tag = number << 3
        return (bytes([tag]) if tag < 128 else bytes([tag & 127 | 128, tag >> 7])) + bytes([value])
    size = len(value)
    return bytes([number << 3 | 2]) + (bytes([size]) if size < 128 else bytes([size & 127 | 128, size >> 7])) + value


@pytest.fixture
def unigram(tmp_path):
    """A small model of made-up pieces with random scores."""
    rng = random.Random(3)
    names = {"▁", *"abcdefg"} | {"".join(rng.choice("abcdefg") for _ in range(rng.randrange(2, 6))) for _ in range(300)}
    names |= {"▁" + n for n in sorted(names)[:150]}
    pieces = [("<unk>", 0.0, 2), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256)),
              *((n, -rng.uniform(3, 12), 1) for n in sorted(names))]
    data = b"".join(field(1, field(1, n.encode()) + field(2, s) + field(3, k)) for n, s, k in pieces)
    data += field(2, field(3, 1) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))
    (tmp_path / "unigram.model").write_bytes(data)
    return str(tmp_path / "unigram.model")


def test_equals_the_library_on_a_unigram_model(unigram):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdefg  é\n") for _ in range(rng.randrange(80))) for _ in range(400)]
    library = sentencepiece.SentencePieceProcessor(model_file=unigram)
    same = 0
    for text, ids in zip(texts, encode_texts(texts, read_pieces(unigram))):
        want = library.encode(text)
        same += ids.tolist() == want  # segmentations with equal sums may come in another order
        assert sorted(ids.tolist()) == sorted(want)
    assert same > 0.95 * len(texts)


def test_scores_of_a_merge_based_model():
    """The best segmentation by the logarithm of places is near the library's merges, not longer by a seventh."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, library = read_pieces(file), sentencepiece.SentencePieceProcessor(model_file=file)
    assert pieces.scores.min() > -11 and len(set(pieces.scores)) == len(pieces.scores)
    text = (encode_texts.__doc__ + encode.__doc__ + read_pieces.__doc__) * 3
    ours, theirs = len(encode_texts([text], pieces)[0]), len(library.encode(text))
    assert theirs <= ours < 1.09 * theirs


def test_a_long_word_has_the_best_sum():
    """Checked against a plain search, with characters that have no piece among the letters."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = dict(zip(pieces.ids.tolist(), pieces.scores.tolist()))
    rng = random.Random(2)
    word = "".join(rng.choice("etaoinshrdluetaoin") for _ in range(5000))
    word = "\U000e0100" + word[:2500] + "\U000e0100" + word[2500:]
    texts = {pieces.texts[i].decode("utf-8", "ignore"): s for i, s in score.items()}
    unknown, best = min(score.values()) - 10, [0.0]
    whole = " " + word if pieces.prefix else word
    for end in range(1, len(whole) + 1):
        sums = [best[start] + texts[part] for start in range(max(0, end - pieces.longest), end) if (part := whole[start:end]) in texts]
        best.append(max(sums, default=best[-1] + unknown))
    ids = encode_texts([word], pieces)[0].tolist()
    assert abs(sum(score.get(i, 0) for i in ids) + 2 * unknown - best[-1]) < 1e-6


def test_round_trip(spark, words):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [*ODD, *(" ".join(words(50)) for _ in range(20))]
    assert [decode_ids(x, pieces) for x in encode_texts(texts, pieces)] == texts
    df = spark.createDataFrame([(i, t, "p") for i, t in enumerate([*texts, None])], "doc_id long, text string, pieces string")
    got = encode(df, pieces, decoded="decoded")
    assert got.columns == ["doc_id", "text", "pieces", "decoded"]
    assert decode(got, pieces, out="again").where("not (decoded <=> again)").count() == 0
    assert got.where("not (text <=> decoded)").count() == 0 and got.count() == len(texts) + 1
    assert decode(encode(df.limit(0), pieces), pieces).count() == 0
