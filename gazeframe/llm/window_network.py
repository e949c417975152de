"""A small NumPy network that predicts a masked word from its context window, with an open vocabulary.

The network stores no vocabulary. A word's embedding is the sum of the embeddings of its hashed subword *pieces*:
its prefix, its suffix and the whole word (Bojanowski, Grave, Joulin and Mikolov 2017). The context embeddings pass
through a hidden layer to produce a *query*, and a word's unnormalised probability is its corpus count times
``1 + (query . vector) ** 2``. In this spherical softmax (de Brébisson and Vincent 2016) the normalising constant
is a quadratic form in the corpus's second *moments*, the mean outer product ``vector x vector`` over all tokens:

    P(word | context) = P(word) * (1 + (query . vector) ** 2) / (1 + query . moments . query).

The fraction is the word's *lift*. The probabilities sum to exactly one over the whole vocabulary, yet the cost
of a prediction is independent of the vocabulary size.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash

from gazeframe.llm.batches import lengths_to_offsets, to_byte_buffer, concat_ranges
from gazeframe.llm.words import TokenizedTexts

_AFFIX_BYTES = 3
_PADDING_ID = 0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each training mini-batch has up to _STRIPS sequences of _STRIP_WORDS consecutive tokens.
_STRIPS, _STRIP_WORDS = 64, 28
_SCORING_BATCH_WORDS = 2048
_ADAGRAD_INITIAL_ACCUMULATOR = 1e-2
# Scale down the dense layers' learning rate, or they would saturate before the word embeddings have separated.
_LAYER_LR_SCALE = 0.3


class Network(NamedTuple):
    """The model parameters. ``pieces`` is the embedding table, whose row 0 is the padding at text boundaries."""

    pieces: np.ndarray
    window: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def reach(self) -> int:
        return self.window.shape[1] // self.pieces.shape[1] // 2

    def spell(self, words: pa.Array) -> np.ndarray:
        """Hash each non-empty word to its three piece IDs (embedding table rows), one column per word."""
        data, offsets = to_byte_buffer(words)
        data = np.frombuffer(data, np.uint8)
        keys = np.empty((3, len(words)), np.uint64)
        keys[0], keys[1], keys[2] = (
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, words.to_numpy(False)), np.uint64
            ),
            1,
            2,
        )
        for i in range(_AFFIX_BYTES):
            keys[1:] <<= np.uint64(8)
            keys[1:] |= data.take(
                [offsets[:-1] + i, offsets[1:] - 1 - i], mode="clip"
            ) * (np.diff(offsets) > i)
        return 1 + (
            (keys * _HASH_MULTIPLIER >> np.uint64(32)) % np.uint64(len(self.pieces) - 1)
        ).astype(np.int32)

    def spell_texts(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the piece IDs of every token, with ``reach`` padding positions around each text."""
        lengths = np.diff(tokens.bounds)
        starts = lengths_to_offsets(lengths + self.reach) + self.reach
        codes = np.zeros(starts[-1], np.intp)
        codes[concat_ranges(starts[:-1], lengths)] = tokens.codes + 1
        return np.insert(self.spell(tokens.distinct), 0, _PADDING_ID, axis=1).take(
            codes, axis=1
        )

    def vectors(self, piece_ids: np.ndarray) -> np.ndarray:
        """Return the word embeddings, one column per word. The last row is always one."""
        embeddings = np.ones((self.pieces.shape[1] + 1, piece_ids.shape[1]), np.float32)
        embeddings[:-1] = self.pieces.take(piece_ids, axis=0).sum(axis=0).T
        return embeddings

    def summed_moments(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Sum the outer products of the word embeddings, weighted by ``counts``."""
        embeddings = self.vectors(self.spell(words)).astype(float)
        return (embeddings * counts) @ embeddings.T


def init_network(
    n_pieces: int, width: int, n_hidden: int, reach: int, seed: int
) -> Network:
    """Randomly initialise a network so that its lifts are close to one."""
    rng = np.random.default_rng(seed)
    n_inputs = 2 * reach * width
    shapes = [
        (n_pieces, width),
        (n_hidden, n_inputs),
        (n_hidden, 1),
        (width + 1, n_hidden),
        (width + 1, 1),
    ]
    scales = [0.05, n_inputs**-0.5, 0.0, n_hidden**-0.5, 0.0]
    network = Network(
        *(
            rng.standard_normal(shape, np.float32) * scale
            for shape, scale in zip(shapes, scales)
        )
    )
    network.output_bias[-1] = 1
    return network


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=0)


class _ForwardPass:
    """The forward pass over all but the first and last ``reach`` tokens of a sequence, one column per token."""

    def __init__(self, network: Network, piece_ids: np.ndarray):
        embeddings = network.vectors(piece_ids)
        n = piece_ids.shape[1] - 2 * network.reach
        self.network = network
        self.offsets = [
            np.s_[:, start : start + n] for start in range(2 * network.reach + 1)
        ]
        self.masked = self.offsets.pop(network.reach)
        self.answers = embeddings[self.masked]
        self.neighbours = np.concatenate(
            [embeddings[:-1][offset] for offset in self.offsets]
        )
        self.hidden = np.tanh(network.window @ self.neighbours + network.hidden_bias)
        self.queries = network.output @ self.hidden + network.output_bias
        self.matches = _dot(self.queries, self.answers)

    def lifts(self, moments: np.ndarray) -> np.ndarray:
        return (1 + self.matches**2) / (1 + _dot(self.queries, moments @ self.queries))

    def gradient(self, loss_mask: np.ndarray) -> Network:
        """Backpropagate the loss, which is minus half the summed log lifts of the tokens in ``loss_mask``.

        The moments are estimated from those same tokens. The result's ``pieces`` field holds the gradient with
        respect to the token embeddings, not the embedding table.
        """
        network = self.network
        targets = self.answers * loss_mask
        queries = self.queries
        projected = (targets @ self.answers.T / loss_mask.sum()) @ queries
        numer_coef = loss_mask * self.matches / (1 + self.matches**2)
        denom_coef = loss_mask / (1 + _dot(queries, projected))
        grad_queries = denom_coef * projected - numer_coef * targets
        grad_targets = (
            (queries * denom_coef) @ queries.T / loss_mask.sum()
        ) @ targets - numer_coef * queries
        grad_preactivation = (network.output.T @ grad_queries) * (1 - self.hidden**2)

        grad_embeddings = np.zeros(
            (len(targets) - 1, len(loss_mask) + 2 * network.reach), np.float32
        )
        grad_embeddings[self.masked] = grad_targets[:-1]
        grad_context = (network.window.T @ grad_preactivation).reshape(
            len(self.offsets), len(grad_embeddings), -1
        )
        for offset, grad in zip(self.offsets, grad_context, strict=True):
            grad_embeddings[offset] += grad
        return Network(
            grad_embeddings,
            grad_preactivation @ self.neighbours.T,
            grad_preactivation.sum(axis=1, keepdims=True),
            grad_queries @ self.hidden.T,
            grad_queries.sum(axis=1, keepdims=True),
        )


def compute_log_lifts(
    network: Network, moments: np.ndarray, piece_ids: np.ndarray
) -> np.ndarray:
    """Return the log lift of each token in the output of ``spell_texts``, predicted with that token masked."""
    reach = network.reach
    moments = moments.astype(np.float32)
    lifts = [np.empty(0)]
    for start in range(0, piece_ids.shape[1] - 2 * reach, _SCORING_BATCH_WORDS):
        lifts.append(
            _ForwardPass(
                network, piece_ids[:, start : start + _SCORING_BATCH_WORDS + 2 * reach]
            ).lifts(moments)
        )
    return np.log(np.concatenate(lifts)[piece_ids[0, reach:-reach] != _PADDING_ID])


class AdagradTrainer(NamedTuple):
    """A network with its Adagrad squared-gradient accumulators: one per embedding row and per other parameter."""

    network: Network
    squares: Network

    @classmethod
    def starting_from(cls, network: Network) -> Self:
        template = network._replace(pieces=network.pieces[:, 0])
        return cls(
            network,
            Network(
                *(
                    np.full_like(param, _ADAGRAD_INITIAL_ACCUMULATOR)
                    for param in template
                )
            ),
        )

    def flattened(self) -> np.ndarray:
        return np.concatenate(
            [array.ravel() for array in (*self.network, *self.squares)]
        )

    def filled_from(self, flat_state: np.ndarray) -> Self:
        """Return a trainer with the same shapes, with its values copied from the output of ``flattened``."""
        templates = (*self.network, *self.squares)
        chunks = np.split(
            flat_state.astype(np.float32),
            np.cumsum([template.size for template in templates])[:-1],
        )
        arrays = [
            chunk.reshape(template.shape)
            for chunk, template in zip(chunks, templates, strict=True)
        ]
        return AdagradTrainer(
            Network(*arrays[: len(self.network)]), Network(*arrays[len(self.network) :])
        )

    def learn(self, piece_ids: np.ndarray, rate: float, seed: int) -> None:
        """Train for one epoch on the output of ``spell_texts``, predicting each token once in shuffled sequences."""
        reach = self.network.reach
        starts = np.random.default_rng(seed).permutation(
            np.arange(0, piece_ids.shape[1], _STRIP_WORDS)
        )
        offsets = np.arange(_STRIP_WORDS + 2 * reach)
        is_target = (offsets >= reach) & (offsets < reach + _STRIP_WORDS)
        for batch_starts in np.array_split(starts, -(-len(starts) // _STRIPS)):
            batch = piece_ids.take(batch_starts[:, None] + offsets, axis=1, mode="clip")
            loss_mask = (
                (is_target & (batch[0] != _PADDING_ID))
                .ravel()[reach:-reach]
                .astype(np.float32)
            )
            if loss_mask.any():
                self._step(batch.reshape(len(batch), -1), loss_mask, rate)

    def _step(self, piece_ids: np.ndarray, loss_mask: np.ndarray, rate: float) -> None:
        grad_embeddings, *grad_layers = _ForwardPass(self.network, piece_ids).gradient(
            loss_mask
        )
        for param, accumulator, grad in zip(
            self.network[1:], self.squares[1:], grad_layers, strict=True
        ):
            accumulator += grad**2
            param -= _LAYER_LR_SCALE * rate * grad / np.sqrt(accumulator)
        rows, grad = _sum_by_piece(piece_ids, grad_embeddings, len(self.network.pieces))
        accumulator = self.squares.pieces[rows] + np.einsum(
            "ij,ij->i", grad, grad
        ) / len(grad_embeddings)
        grad *= (rate / np.sqrt(accumulator))[:, None]
        self.squares.pieces[rows], self.network.pieces[rows] = (
            accumulator,
            self.network.pieces.take(rows, 0) - grad,
        )


def _sum_by_piece(
    piece_ids: np.ndarray, token_grads: np.ndarray, n_pieces: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct piece IDs, found without sorting, and the sum of the token gradients for each."""
    flat_ids = piece_ids.ravel().astype(np.intp)
    id_to_index = np.empty(n_pieces, np.int32)
    id_to_index[flat_ids] = positions = np.arange(len(flat_ids), dtype=np.int32)
    distinct_ids = flat_ids.compress(id_to_index[flat_ids] == positions)
    id_to_index[distinct_ids] = positions[: len(distinct_ids)]
    sums = np.zeros((len(distinct_ids), len(token_grads)), np.float32)
    # View pairs of floats as complex numbers so that the scatter-add handles two values at a time.
    pairs = sums.view(np.complex64)
    addends = np.ascontiguousarray(token_grads.T).view(np.complex64).ravel()
    flat_indices = np.arange(pairs.size).reshape(pairs.shape)
    for rows in id_to_index[flat_ids].reshape(piece_ids.shape):
        np.add.at(pairs.ravel(), flat_indices.take(rows, axis=0).ravel(), addends)
    return distinct_ids, sums
