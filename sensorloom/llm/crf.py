"""A linear-chain conditional random field (CRF) that tags the words of each line using word-shape features."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from sensorloom.llm.learning import BoundedCache, full_shape, minimize, short_shape
from sensorloom.llm.spans import Span

MODEL_EVIDENCE = "model"

_OUTSIDE_LABEL = "O"
_WORD_PATTERN = re.compile(r"\S+")
# Matches a word shape without surrounding punctuation, but keeps a "+" or "(" that starts a number.
_SHAPE_CORE_PATTERN = re.compile(r"(?:[+(](?=d))?[Xxd](?:.*[Xxd])?")
_LETTERS_PATTERN = re.compile(r"[Xx]+")
_MAX_SHAPE_LENGTH = 40
_MIN_CUE_COUNT = 5
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with BIO ``labels``: O, then B-kind for the first word of a span and I-kind for the rest.

    ``emissions[f]`` holds the per-label weights that feature f contributes to the current, next and previous word.
    ``transitions[a, b]`` is the score of label b following a; line boundaries are treated as O.
    """

    labels: tuple[str, ...]
    features: dict[str, int]
    cues: frozenset[str]
    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> "Tagger":
        """Train on (text, spans) examples by maximizing the L2-regularized conditional log-likelihood."""
        lines = [line for text, spans in examples for line in _label_lines(text, spans)]
        words = [word for line in lines for word, _ in line]
        tags = [tag for line in lines for _, tag in line]
        labels = (_OUTSIDE_LABEL, *sorted(set(tags) - {_OUTSIDE_LABEL}))
        cue_counts = Counter(
            word.lower()
            for line in lines
            for (word, tag), (_, next_tag) in zip(line, line[1:])
            if tag != next_tag
        )
        cues = frozenset(
            word for word, count in cue_counts.items() if count >= _MIN_CUE_COUNT
        )
        word_features = [_extract_features(*_word_type(word, cues)) for word in words]
        features = {
            name: index for index, name in enumerate(sorted(set(chain(*word_features))))
        }
        word_indices = np.repeat(
            np.arange(len(words)), [len(names) for names in word_features]
        ).astype(int)
        feature_indices = np.array(
            [features[name] for name in chain(*word_features)], int
        )
        targets = np.eye(len(labels))[[labels.index(tag) for tag in tags]]
        lengths = np.array([len(line) for line in lines], int)
        return cls(
            labels,
            features,
            cues,
            *_fit(word_indices, feature_indices, targets, lengths),
        )

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each text from its most likely label sequence. All lines are decoded in one batch."""
        lines = [
            [words for line in text.split("\n") if (words := line.split())]
            for text in texts
        ]
        lengths = np.fromiter(map(len, chain(*lines)), int)
        word_types: dict[tuple[str, str], int] = {}
        type_id_cache = BoundedCache(
            lambda word: word_types.setdefault(
                _word_type(word, self.cues), len(word_types)
            )
        )
        type_ids = np.fromiter(
            map(type_id_cache.__getitem__, chain.from_iterable(chain(*lines))),
            int,
            lengths.sum(),
        )
        type_scores = np.zeros((len(word_types), *self.emissions.shape[1:]), np.float32)
        for type_id, word_type in enumerate(word_types):
            feature_indices = [
                self.features[name]
                for name in _extract_features(*word_type)
                if name in self.features
            ]
            type_scores[type_id] = self.emissions[feature_indices].sum(axis=0)
        tags = viterbi(
            _emission_scores(type_scores[type_ids], lengths),
            self.transitions.astype(np.float32),
            lengths,
        )
        text_ends = np.cumsum(
            [sum(map(len, text_lines)) for text_lines in lines], dtype=int
        )
        return [
            list(self._tagged_spans(text, text_tags))
            for text, text_tags in zip(texts, np.split(tags, text_ends))
        ]

    def _tagged_spans(self, text: str, tags: np.ndarray) -> Iterator[Span]:
        if not tags.any():
            return
        span = None
        for word, tag in zip(_WORD_PATTERN.finditer(text), tags.tolist()):
            prefix, _, kind = self.labels[tag].partition("-")
            if span and (
                prefix != "I"
                or kind != span.kind
                or "\n" in text[span.end : word.start()]
            ):
                yield span
                span = None
            if kind:
                core = _SHAPE_CORE_PATTERN.search(full_shape(word[0]))
                start, end = (
                    (word.start() + offset for offset in core.span())
                    if core
                    else word.span()
                )
                span = Span(kind, span.start if span else start, end, MODEL_EVIDENCE)
        if span:
            yield span


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the most likely label sequence from per-word label ``scores``, for concatenated lines of ``lengths``."""
    timesteps = _timestep_indices(lengths)
    lattice, incoming = [], transitions[0][:, None]
    for indices in timesteps:
        path_scores = incoming[:, : len(indices)] + np.ascontiguousarray(
            scores[indices].T
        )
        path_scores -= path_scores[0]
        lattice.append(path_scores)
        incoming = (path_scores[:, None, :] + transitions[:, :, None]).max(axis=0)
    tags = np.zeros(len(scores), int)
    next_tags = np.zeros(len(lengths), int)
    for indices, path_scores in zip(reversed(timesteps), reversed(lattice)):
        tags[indices] = next_tags[: len(indices)] = (
            path_scores + transitions[:, next_tags[: len(indices)]]
        ).argmax(axis=0)
    return tags


def _timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Return, for each timestep, the flat word index of every line that is long enough, longest line first."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        starts[:batch_size] + timestep
        for timestep, batch_size in enumerate(batch_sizes.tolist())
    ]


def _word_type(word: str, cues: frozenset[str]) -> tuple[str, str]:
    """Reduce a word to the CRF's inputs: its shape, and its lowercase form if it is a cue (often precedes a span)."""
    return full_shape(word), word.lower() if word.lower() in cues else ""


def _extract_features(shape: str, cue: str) -> list[str]:
    match = _SHAPE_CORE_PATTERN.search(shape)
    core, prefix, suffix = (
        (match[0], shape[: match.start()], shape[match.end() :])
        if match
        else (shape, "", "")
    )
    return [
        "bias",
        f"shape={_LETTERS_PATTERN.sub('x', core)[:_MAX_SHAPE_LENGTH]}",
        f"outline={short_shape(core)[:_MAX_SHAPE_LENGTH]}",
        f"marks={''.join(sorted(set(core) - set('Xxd')))[:_MAX_SHAPE_LENGTH]}",
        f"digits={min(core.count('d'), 20)}",
        f"before={prefix[-1:]}",
        f"after={suffix[:1]}",
        f"cue={cue}",
    ]


def _label_lines(text: str, spans: Sequence[Span]) -> Iterator[list[tuple[str, str]]]:
    def get_bio_label(word: re.Match) -> str:
        span = next(
            (
                span
                for span in spans
                if span.start < word.end() and word.start() < span.end
            ),
            None,
        )
        return (
            _OUTSIDE_LABEL
            if span is None
            else f"{'B' if word.start() <= span.start else 'I'}-{span.kind}"
        )

    for line in re.finditer(r"[^\n]+", text):
        if labelled_words := [
            (word[0], get_bio_label(word))
            for word in _WORD_PATTERN.finditer(text, *line.span())
        ]:
            yield labelled_words


def _transition_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a boolean column vector that is true where a pair of consecutive words is on the same line."""
    mask = np.ones((lengths.sum(), 1), bool)
    mask[np.cumsum(lengths) - 1] = False
    return mask[:-1]


def _emission_scores(window_scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    scores = window_scores[:, 0].copy()
    mask = _transition_mask(lengths)
    scores[1:] += window_scores[:-1, 1] * mask
    scores[:-1] += window_scores[1:, 2] * mask
    return scores


def _fit(
    word_indices: np.ndarray,
    feature_indices: np.ndarray,
    targets: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the emission and transition weights.

    Word ``word_indices[i]`` has feature ``feature_indices[i]``; ``targets`` holds each word's one-hot label.
    """
    num_labels = targets.shape[1]
    num_features = feature_indices.max(initial=-1) + 1
    mask = _transition_mask(lengths)
    line_ends = np.cumsum(lengths)
    design_matrix = np.zeros((num_features, len(targets)), np.float32)
    design_matrix[feature_indices, word_indices] = 1
    observed_transitions = (targets[:-1] * mask).T @ targets[1:]

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[num_labels**2 :].reshape(
            num_features, 3, num_labels
        ), parameters[: num_labels**2].reshape(num_labels, num_labels)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        emissions, transitions = unpack(parameters)
        window_scores = np.tensordot(design_matrix.T, emissions.astype(np.float32), 1)
        marginals, expected_transitions = _forward_backward(
            _emission_scores(window_scores, lengths).astype(float), transitions, lengths
        )
        residuals = marginals - targets
        transition_grad = expected_transitions - observed_transitions
        transition_grad[0] += residuals[line_ends - lengths].sum(axis=0)
        transition_grad[:, 0] += residuals[line_ends - 1].sum(axis=0)
        window_grad = np.zeros_like(window_scores)
        window_grad[:, 0], window_grad[:-1, 1], window_grad[1:, 2] = (
            residuals,
            residuals[1:] * mask,
            residuals[:-1] * mask,
        )
        return (
            np.concatenate(
                [
                    transition_grad.ravel(),
                    np.tensordot(design_matrix, window_grad, 1).ravel(),
                ]
            )
            + _L2_PENALTY * parameters
        )

    return unpack(
        minimize(
            compute_gradient, np.zeros(num_labels**2 + num_features * 3 * num_labels)
        )
    )


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts."""
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    timesteps = _timestep_indices(lengths)
    alpha = np.zeros_like(exp_emissions)
    incoming = exp_transitions[:1]
    for indices in timesteps:
        alpha[indices] = _normalize_rows(
            incoming[: len(indices)] * exp_emissions[indices]
        )
        incoming = alpha[indices] @ exp_transitions
    beta = np.tile(exp_transitions[:, 0], (len(scores), 1))
    expected_transitions = np.zeros_like(exp_transitions)
    for indices in reversed(timesteps[1:]):
        weighted_beta = exp_emissions[indices] * beta[indices]
        prev_beta = weighted_beta @ exp_transitions.T
        prev_alpha = alpha[indices - 1]
        expected_transitions += exp_transitions * (
            (prev_alpha / (prev_alpha * prev_beta).sum(axis=1, keepdims=True)).T
            @ weighted_beta
        )
        beta[indices - 1] = _normalize_rows(prev_beta)
    return _normalize_rows(alpha * beta), expected_transitions


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
