"""A SentencePiece model as a weighted transducer from characters to piece ids.

Three state machines are compiled from the model file and lazily composed with each input:

1. The normaliser rewrites the text and prepends a space (the dummy prefix).
2. The lexicon, an automaton over all pieces, turns the text into a lattice with an arc for every
   matching piece. Out-of-vocabulary characters get a byte fallback arc.
3. The grammar assigns each arc a weight given the previous arc.

The encoding is the shortest path in the tropical semiring, i.e. the path with the lowest total
weight. In a unigram model, an arc's weight is its negative log probability. A BPE model has merge
ranks instead, but a piece sequence is a valid encoding if and only if every adjacent pair is the
encoding of its own text (Berglund and van der Merwe 2023). The BPE grammar gives such pairs weight
0 and all others infinite weight. For both model types, the ids match SentencePiece's output.
"""

import math
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from rimewatch.functions.arrays import to_list_array
from rimewatch.llm.words import raw_bytes

# SentencePiece's whitespace marker. The state machines here use a literal space instead.
_SPACE_MARK = "▁"
_FALLBACK = -1
# Per-task cache sizes for paths and piece pairs. The pair hash table has a prime size.
_PATH_CACHE_SIZE = 170_000
_JUNCTION_SLOTS = 1_048_573


class PieceTransducer:
    """Encodes and decodes Arrow arrays with a serialized unigram or BPE model."""

    def __init__(self, model_bytes: bytes) -> None:
        model = model_format.ModelProto.FromString(model_bytes)
        piece_types = model.SentencePiece
        trainer = model.trainer_spec
        normaliser = model.normalizer_spec
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
            or any(
                piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError(
                "only unigram and BPE models without custom pieces can be compiled"
            )

        self._rules = model_bytes if normaliser.precompiled_charsmap else None
        self._marks_start = normaliser.add_dummy_prefix
        self._squeezes = normaliser.remove_extra_whitespaces
        self._unknown = trainer.unk_id
        self._merges = trainer.model_type == trainer.BPE
        self._costs = {}
        self._byte_ids = {}
        piece_to_id = {}
        surfaces = []
        for piece_id, piece in enumerate(model.pieces):
            surface = (
                trainer.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
            if piece.type == piece_types.NORMAL:
                piece_text = piece.piece.replace(_SPACE_MARK, " ")
                self._costs[piece_text], piece_to_id[piece_text], surface = (
                    -piece.score,
                    piece_id,
                    piece_text.encode(),
                )
            elif piece.type == piece_types.BYTE:
                surface = bytes.fromhex(piece.piece[3:5])
                self._byte_ids[surface[0]] = piece_id
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._compile_lexicon(piece_to_id)
        self._histories = {}
        self._junctions = array("q")
        self._paths = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, treating null as an empty string."""
        data, offsets = raw_bytes(self._normalised(texts.fill_null("")))
        # Every path passes through the byte boundaries that no piece spans, so split there and
        # search each distinct segment only once.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        get_cached = self._paths.get
        compute_path = self._remembered_path
        paths = [
            get_cached(segment) or compute_path(segment)
            for segment in segments.dictionary.to_numpy(False)
        ]
        packed, path_offsets = raw_bytes(
            pa.array(paths, pa.large_binary()).take(segments.indices)
        )
        ids = packed.view(np.int32)
        path_offsets = path_offsets[np.searchsorted(boundaries, offsets)] // 4
        if not self._byte_ids:
            ids, path_offsets = self._unknown_runs_merged(ids, path_offsets)
        return to_list_array(ids, np.diff(path_offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text.

        Invalid UTF-8 becomes U+FFFD, and out-of-range ids decode as the unknown piece.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        data, offsets = raw_bytes(self._surfaces.take(flat_ids))
        ends = offsets[np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        prefix = b" " if self._marks_start else b""
        texts = (
            part.tobytes().removeprefix(prefix) for part in np.split(data, ends)[:-1]
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _compile_lexicon(self, piece_to_id: dict[str, int]) -> None:
        self._lexicon = ahocorasick.Automaton()
        self._lengths = {
            piece_id: len(piece_text) for piece_text, piece_id in piece_to_id.items()
        }
        spanned = np.zeros((256, 256), bool)
        spanned[:, 0x80:0xC0] = True  # UTF-8 continuation bytes
        for piece_text, piece_id in piece_to_id.items():
            if self._merges and self._merge_history(piece_text)[-1][1] != piece_text:
                continue
            cost = 0.0 if self._merges else self._costs[piece_text]
            self._lexicon.add_word(piece_text, (piece_id, len(piece_text), cost))
            piece_bytes = list(piece_text.encode())
            spanned[piece_bytes[:-1], piece_bytes[1:]] = True
        self._lexicon.make_automaton()
        self._spanned = spanned.ravel()

    def _merge_history(self, piece_text: str) -> list[tuple[float, str, str]]:
        """Return the rank of each BPE merge, with the first and last symbols before that merge."""
        symbols, history, rank = list(piece_text), [], 0.0
        while rank < math.inf:
            ranks = [
                self._costs.get(a + b, math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            rank = min(ranks, default=math.inf)
            history.append((rank, symbols[0], symbols[-1]))
            if rank < math.inf:
                idx = ranks.index(rank)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return history

    def _junction(self, left_id: int, right_id: int) -> float:
        """Return the BPE grammar weight of two adjacent pieces.

        It is infinite if a merge crosses their boundary before both are complete, and 0 otherwise.
        """
        for piece_id in (left_id, right_id):
            if piece_id not in self._histories:
                self._histories[piece_id] = self._merge_history(
                    self._surfaces[piece_id].as_py().decode()
                )
        left_merges = iter(self._histories[left_id])
        right_merges = iter(self._histories[right_id])
        (left_rank, _, left_symbol), (right_rank, right_symbol, _) = next(
            left_merges
        ), next(right_merges)
        while True:
            boundary_rank = self._costs.get(left_symbol + right_symbol, math.inf)
            # Break rank ties by applying the leftmost merge first.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return math.inf
            if left_rank == right_rank == math.inf:
                return 0.0
            if left_rank <= right_rank:
                left_rank, _, left_symbol = next(left_merges)
            else:
                right_rank, right_symbol, _ = next(right_merges)

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._rules:
            # The character map is a precompiled transducer that only SentencePiece can read.
            processor = sentencepiece.SentencePieceProcessor(model_proto=self._rules)
            texts = pa.array(
                [processor.normalize(text) for text in texts.to_pylist()], pa.string()
            )
            return pc.replace_substring(texts, _SPACE_MARK, " ")
        texts = texts.cast(pa.string())
        if self._squeezes:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), " +", " ")
            texts = pc.utf8_rtrim(texts, " " + _SPACE_MARK)
        if self._marks_start:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, _SPACE_MARK, " ")

    def _remembered_path(self, segment: bytes) -> bytes:
        if len(self._paths) > _PATH_CACHE_SIZE:
            self._paths.clear()
        self._junctions = self._junctions or array("q", [0]) * _JUNCTION_SLOTS
        ids = self._shortest_path(segment.decode(errors="replace"))
        path = self._paths[segment] = array("i", ids).tobytes()
        return path

    def _shortest_path(self, text: str) -> list[int]:
        """Run a Viterbi search: relax the lattice arcs in order of end position, then backtrack.

        One backpointer per position is enough: a unigram grammar has a single state, and in a BPE
        grammar only one piece can end at each position.
        """
        distance = [0.0] * (len(text) + 1)
        backpointers = [_FALLBACK] * (len(text) + 1)
        pair_cache = self._junctions
        is_bpe = self._merges
        vocab_size = len(self._surfaces)
        for last_idx, (piece_id, length, cost) in self._lexicon.iter(text):
            end = last_idx + 1
            start = end - length
            cost += distance[start]
            if backpointers[end] != _FALLBACK and cost >= distance[end]:
                continue
            prev_id = backpointers[start]
            if is_bpe and prev_id != _FALLBACK:
                # A cached pair's slot holds its key, negated if the grammar forbids the pair.
                pair_key = prev_id * vocab_size + piece_id + 1
                cached = pair_cache[slot := pair_key % _JUNCTION_SLOTS]
                if cached != pair_key and cached != -pair_key:
                    cached = pair_cache[slot] = (
                        -pair_key if self._junction(prev_id, piece_id) else pair_key
                    )
                if cached < 0:
                    continue
            distance[end], backpointers[end] = cost, piece_id
        return self._walk_back(text, backpointers)

    def _walk_back(self, text: str, backpointers: list[int]) -> list[int]:
        path, end = [], len(text)
        while end:
            piece_id = backpointers[end]
            if piece_id != _FALLBACK:
                path.append(piece_id)
            elif self._byte_ids:
                path.extend(
                    self._byte_ids[byte] for byte in text[end - 1].encode()[::-1]
                )
            else:
                path.append(self._unknown)
            end -= self._lengths.get(piece_id, 1)
        return path[::-1]

    def _unknown_runs_merged(self, ids: np.ndarray, offsets: np.ndarray) -> tuple:
        """Collapse consecutive unknown ids within each text, for models without byte fallback."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], np.cumsum(keep_mask)[offsets] - 1
