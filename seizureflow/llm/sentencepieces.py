"""SentencePiece encoding and decoding of documents with the tokenizers library.

The model file is read as it is (a protobuf message): its pieces, scores, normaliser and flags are
rebuilt as a tokenizers pipeline, for unigram and byte-pair models. Where no piece of a byte-pair model
reaches over the start of a word, each new word of a batch is encoded once. Batches are encoded by
several threads. Every encoding is decoded again and compared with the sentencepiece library's own:
word by word where words are encoded apart, else text by text. A text with a word that differs is
encoded whole by that library and takes its ids, so results are right either way.

Null and empty texts have no tokens. `lossless` tells whether decoding gives back the very text: not
so where the model's normaliser changes it, or for the marker U+2581 itself, which reads as a space.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from seizureflow.llm import text as tx

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
#: Words whose ids a task remembers.
KNOWN_WORDS = 500_000
#: New words encoded on end; the pipeline splits them again.
RUN = 2000
WORD = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")


def read_message(data: bytes) -> dict[int, list]:
    """Fields of a protobuf message by number: integers, 4- or 8-byte strings, or bytes."""
    fields: dict[int, list] = {}
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            value = varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            value = data[at : at + size]
            at += size
        fields.setdefault(number, []).append(value)
    return fields


class Encoder(NamedTuple):
    """tokenizer: the whole pipeline. words: the same for words with the spaces before them, if the
    model treats words independently."""

    tokenizer: Tokenizer
    words: Tokenizer | None


def build_encoder(model: bytes) -> Encoder:
    """Pipelines of the tokenizers library that encode and decode as the SentencePiece model does."""
    fields = read_message(model)
    pieces = []
    for raw in fields[1]:
        piece = read_message(raw)
        pieces.append((piece[1][0].decode(), struct.unpack("<f", piece.get(2, [bytes(4)])[0])[0], piece.get(3, [NORMAL])[0]))
    trainer, rules = read_message(fields[2][0]), read_message(fields.get(3, [b""])[0])
    flag = lambda spec, number, default: bool(spec.get(number, [default])[0])
    fallback = flag(trainer, 35, False)
    unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
    merging = trainer.get(3, [UNIGRAM])[0] == BPE
    if merging:
        vocab = {piece: i for i, (piece, _, _) in enumerate(pieces)}
        usable = {piece for piece, _, kind in pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [(-score, vocab[piece[:k]], vocab[piece[k:]], piece[:k], piece[k:])
                  for piece, score, _ in pieces if piece in usable for k in range(1, len(piece)) if piece[:k] in usable and piece[k:] in usable]
        engine = models.BPE(vocab, [m[3:] for m in sorted(merges)], unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
    else:
        engine = models.Unigram([p[:2] for p in pieces], unk_id=unknown, byte_fallback=fallback)

    changes = [normalizers.Precompiled(rules[2][0])] if rules.get(2, [b""])[0] else []
    if flag(rules, 4, True):
        changes += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    prefix = flag(rules, 3, True)

    def pipeline(before: list, after: list) -> Tokenizer:
        tokenizer = Tokenizer(engine)
        tokenizer.normalizer = normalizers.Sequence([*before, normalizers.Replace(" ", SPACE)])
        tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *after])
        return tokenizer

    # A unigram model adds up scores over the whole text, so rounding may tell a text from its words.
    single = merging and prefix and not changes and not any(kind in (NORMAL, USER_DEFINED) and SPACE in piece.lstrip(SPACE) for piece, _, kind in pieces)
    whole = pipeline([*changes, *([normalizers.Prepend(SPACE)] if prefix else [])], [decoders.Strip(" ", 1, 0)] if prefix else [])
    if not single:
        return Encoder(whole, None)
    words = pipeline([], [])
    words.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*"), "isolated")
    return Encoder(whole, words)


def encode_texts(encoder: Encoder, original: sentencepiece.SentencePieceProcessor, texts: list[str], known: dict[str, bytes],
                 broken: set[str]) -> tuple[list[bytes], list[bool]]:
    """Token ids of each text, as 32-bit integers on end, and whether they are the original's and decode to the text.

    known and broken carry the ids of words met before, and the words that the original encodes
    otherwise or that don't decode to themselves.
    """
    packed = lambda ids: np.array(ids, np.int32).tobytes()
    if encoder.words is None:
        ids = [e.ids for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        decoded = encoder.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [packed(x) for x in ids], [a == b and x == original.encode(a) for a, b, x in zip(texts, decoded, ids)]
    # the marker itself reads as a space, so it begins a word too
    words = [WORD.findall(" " + text) if text else [] for text in texts]
    if len(known) > KNOWN_WORDS:
        known.clear()
        broken.clear()
    new = list(set(chain.from_iterable(words)).difference(known))
    blank = [word for word in new if not word.strip(" " + SPACE)]  # would join the next word
    new = [word for word in new if word.strip(" " + SPACE)]
    before = len(original.encode("x"))  # a word in front keeps the spaces of the next one

    def right(text: str, ids: list[int]) -> bool:
        return encoder.words.decode(ids, skip_special_tokens=False) == text and original.encode("x" + text)[before:] == ids

    runs = [*([word] for word in blank), *(new[i : i + RUN] for i in range(0, len(new), RUN))]
    for run, found in zip(runs, encoder.words.encode_batch(["".join(run) for run in runs], add_special_tokens=False)):
        ids = found.ids
        cuts = [0, *(4 * (np.flatnonzero(np.diff(found.word_ids)) + 1)).tolist(), 4 * len(ids)]
        data = packed(ids)
        known.update(zip(run, (data[i:j] for i, j in zip(cuts, cuts[1:])), strict=True))
        if not right("".join(run), ids):
            broken.update(w for w in run if not right(w, np.frombuffer(known[w], np.int32).tolist()))
    return [b"".join(map(known.__getitem__, own)) for own in words], [not broken or broken.isdisjoint(own) for own in words]


@lru_cache(1)
def _loaded(name: str) -> tuple[Encoder, sentencepiece.SentencePieceProcessor]:
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    path = SparkFiles.get(name)
    with open(path, "rb") as file:
        return build_encoder(file.read()), sentencepiece.SentencePieceProcessor(model_file=path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text: doc_id, token_ids, n_tokens, lossless and agrees.

    agrees: whether the tokenizers pipeline gave the ids that the sentencepiece library gives.

    model_path: a SentencePiece model file that the session can read; it is sent to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, original = _loaded(name)
        known: dict[str, bytes] = {}
        broken: set[str] = set()
        for batch in tx.pieces(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids, lossless = encode_texts(encoder, original, texts, known, broken)
            agrees = [True] * len(texts)
            for i, text in enumerate(texts):
                if not lossless[i]:
                    expected = original.encode(text)
                    same = np.array(expected, np.int32).tobytes()
                    agrees[i], ids[i] = same == ids[i], same
                    lossless[i] = original.decode(expected) == text
            sizes = np.array([len(x) // 4 for x in ids], np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(sizes),
                                              pa.array(lossless), pa.array(agrees, pa.bool_())],
                                             names=["doc_id", "token_ids", "n_tokens", "lossless", "agrees"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>, n_tokens int, lossless boolean, agrees boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and text of encoded documents (doc_id, token_ids); null ids give an empty text."""
    encoded.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x or [] for x in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_loaded(name)[0].tokenizer.decode_batch(ids, skip_special_tokens=False), pa.string())],
                                             names=["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")
