"""SentencePiece encoding and decoding on the backend of ``tokenizers``.

The model file is a protobuf message. Its parts are rebuilt one by one: the
normaliser (character map, extra white space, the marker before a text and in
place of each space), the pieces with their scores (unigram scores as they
are; for a merging model, the merges and their order follow from the scores),
byte fallback for characters outside the vocabulary, and a decoder that turns
all of it back. The result is one JSON text that goes to the tasks, where
whole batches are encoded on several threads.

Where no piece of the vocabulary reaches from a word into the space behind it,
each distinct word of a batch is encoded once and texts are put together from
the words' ids. Other models encode whole texts.

Parity with the original library is checked on everything that is encoded, so
it covers every text: where the rebuilt tokenizer differs, the original's ids
are used and the rows concerned say so.

Special strings inside texts are ordinary text, and no special tokens are
added. Null texts count as empty and have no ids. Repeated rows are encoded
alike. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from thermoline.llm.tables import read
from thermoline.llm.token_counts import splits_at_spaces

MARKER = "▁"
MODEL = "piece_bpe_32k.model"
THREADS = 2  # per task
SLICE = 1024  # texts encoded at a time
JOINED = 64  # words

_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6  # types of pieces
_UNIGRAM, _MERGING = 1, 2  # types of models


def _merges(pieces: list) -> list[tuple[str, str]]:
    """Every way to join two pieces to a third, best result first."""
    rank = {p.piece: i for i, p in enumerate(pieces) if p.type == _NORMAL}
    ordered = sorted(rank, key=lambda piece: (-pieces[rank[piece]].score, rank[piece]))
    return [
        (piece[:cut], piece[cut:])
        for piece in ordered
        for cut in range(1, len(piece))
        if piece[:cut] in rank and piece[cut:] in rank
    ]


def _normaliser(spec) -> normalizers.Normalizer:
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])


def rebuild(model: bytes) -> Tokenizer:
    """The tokenizer that a SentencePiece model file describes."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    pieces, kind = list(proto.pieces), proto.trainer_spec.model_type
    unknown = next(i for i, p in enumerate(pieces) if p.type == _UNKNOWN)
    fallback = proto.trainer_spec.byte_fallback
    if kind == _UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback)
    elif kind == _MERGING:
        vocabulary = {p.piece: i for i, p in enumerate(pieces)}
        core = models.BPE(vocabulary, _merges(pieces), unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError(f"SentencePiece model type {kind} is neither unigram nor merging")
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = _normaliser(proto.normalizer_spec)
    if not any(MARKER in p.piece.lstrip(MARKER) for p in pieces):
        # No piece reaches from a word into the next space, so words can be
        # encoded by themselves and remembered.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}+[^{MARKER}]*"), "isolated")
    first = [decoders.Strip(" ", 1, 0)] if proto.normalizer_spec.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *first])
    return tokenizer


def _read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


class Encoder:
    """Encodes texts with the rebuilt tokenizer, checked against the original."""

    def __init__(self, model: bytes, rebuilt: str, threads: int):
        self.tokenizer = Tokenizer.from_str(rebuilt)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.threads = threads
        self.marker = self.tokenizer.token_to_id(MARKER)
        self.by_word = splits_at_spaces(self.original) and self.marker is not None
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.heads = np.array([token.startswith(MARKER) for token in tokens])

    def checked(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """Ids of each text, and whether both libraries agree on them."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        expected = self.original.encode(texts, num_threads=self.threads)
        return expected, [a == b for a, b in zip(ids, expected)]

    def words(self, words: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Ids and parity of distinct words, each with the spaces before it.

        Words behind a single space are encoded many at a time: only their
        first tokens have a marker, which tells them apart again.
        """
        single = np.array([word[1:2] not in ("", " ") for word in words], bool)
        plain = [word[1:] for word, one in zip(words, single) if one]
        joined = [" ".join(plain[i : i + JOINED]) for i in range(0, len(plain), JOINED)]
        ids, agreed = self.checked(joined)
        flat = np.fromiter(chain.from_iterable(ids), np.int32)
        # A space alone is the marker itself.
        rest, same = self.checked([word[1:] for word, one in zip(words, single) if not one])
        others = [own or [self.marker] for own in rest]
        parity = np.empty(len(words), bool)
        parity[single], parity[~single] = np.repeat(agreed, JOINED)[: len(plain)], same
        starts = np.append(np.flatnonzero(self.heads[flat]), len(flat))
        lists = pa.chunked_array([
            pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(flat)), pa.array(others, pa.list_(pa.int32()))
        ]).combine_chunks()
        place = np.empty(len(words), np.int64)
        place[single], place[~single] = np.arange(len(plain)), len(plain) + np.arange(len(others))
        return lists.take(pa.array(place)), parity

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids and parity of each text of a column without nulls."""
        if not self.by_word or pc.any(pc.match_substring(texts, MARKER)).as_py():
            ids, parity = self.checked(texts.to_pylist())
            return pa.array(ids, pa.list_(pa.int32())), pa.array(parity, pa.bool_())
        words, first = _spaced_words(texts)
        found = words.dictionary_encode()
        ids, parity = self.words(found.dictionary.cast(pa.large_string()).to_pylist())
        codes = found.indices.to_numpy()
        ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()[codes]))
        wrong = np.append(0, np.cumsum(~parity[codes]))
        lists = pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), ids.take(found.indices).flatten())
        return lists, pa.array(np.diff(wrong[first]) == 0)


def _spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words with the spaces before them, one space more at each text's start.

    Also gives the first word of each text, and the number of all words.
    """
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[: offsets[-1]]
    space = data == 32
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(starts)
    edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, edges, pa.py_buffer(data)])
    return words, np.searchsorted(starts, offsets)


def encode(documents: DataFrame, model_path: str, threads: int = THREADS) -> DataFrame:
    """``documents`` with ``token_ids`` of ``text``, ``parity`` and ``restored``.

    ``parity`` is false where the original library had to give ids, and
    ``restored`` where decoding the ids doesn't give the text back. Columns
    that already have these names are replaced. The driver reads
    ``model_path``; tasks get its content with the job.
    """
    model = _read_model(model_path)
    rebuilt = rebuild(model).to_str()
    decoder = Decoder(rebuilt)
    documents = documents.drop("token_ids", "parity", "restored")
    names = [*documents.columns, "token_ids", "parity", "restored"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        encoder = Encoder(model, rebuilt, threads)
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                texts = part.column(names.index("text")).cast(pa.string()).fill_null("")
                ids, parity = encoder.encode(texts)
                restored = pc.equal(decoder.decode(ids), pc.replace_substring(texts, MARKER, " "))
                yield pa.RecordBatch.from_arrays([*part.columns, ids, parity, restored], names)
            # Workers live on between tasks; what they don't need goes back.
            pa.default_memory_pool().release_unused()

    schema = documents.withColumns({"token_ids": F.array().cast("array<int>"), "parity": F.lit(True), "restored": F.lit(True)}).schema
    return documents.mapInArrow(run, schema)


class Decoder:
    """Puts texts together from the bytes that each token stands for."""

    def __init__(self, rebuilt: str):
        tokenizer = Tokenizer.from_str(rebuilt)
        self.rebuilt = rebuilt
        self.tokens = [_token_bytes(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
        self.prefixed = tokenizer.decode([tokenizer.token_to_id(MARKER)]) == ""

    def decode(self, ids: pa.Array) -> pa.Array:
        ids = pc.fill_null(ids, pa.scalar([], ids.type)) if ids.null_count else ids
        parts = pa.array(self.tokens, pa.large_binary()).take(ids.flatten())
        _, edges, data = parts.buffers()
        edges = np.frombuffer(edges, np.int64)[: len(parts) + 1]
        ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()))
        joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(edges[ends].copy()), data])
        try:
            texts = joined.cast(pa.large_string())
        except pa.ArrowInvalid:  # ids that stand for half a character
            tokenizer = Tokenizer.from_str(self.rebuilt)
            return pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
        return (pc.replace_substring_regex(texts, r"\A ", "") if self.prefixed else texts).cast(pa.string())


def _token_bytes(token: str) -> bytes:
    """A token's text; single bytes are written as ``<0x0A>``."""
    single = re.fullmatch("<0x([0-9A-F]{2})>", token)
    return bytes.fromhex(single[1]) if single else token.replace(MARKER, " ").encode()


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``token_ids`` stand for.

    A marker character inside a text comes back as a space, as the original
    library has it. Null ids give an empty text.
    """
    rebuilt = rebuild(_read_model(model_path)).to_str()
    decoder = Decoder(rebuilt)
    encoded = encoded.drop("decoded")
    names = [*encoded.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                texts = decoder.decode(part.column(names.index("token_ids")))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names)

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit("")).schema)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document, and whether decoding them gives its text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    encoded = encode(read(spark, folder, "documents").select("doc_id", "text"), model)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "parity", "restored")
