"""Study constants, column mappings and default analysis thresholds."""

from dataclasses import dataclass

TRACKED = "tracked"
CODED = "coded"
SITES = (TRACKED, CODED)

MIXED = "Mixed"
SINGLE = "Single"
TRIAL_TYPES = (MIXED, SINGLE)

# Label for rollup rows that aggregate over all levels of a column.
OVERALL = "all"

# Ids are only unique within a site, so the site is part of the participant key.
PARTICIPANT_KEY = ("site", "study_id")
TRIAL_KEY = (*PARTICIPANT_KEY, "trial_number")

# Participant attributes used in the models.
COVARIATES = ("study_lang_dom", "edu_years", "vocab_total", "lang_mix")

NOUN_ONSET_MS = 3000
BIN_MS = 100


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the three quality filters, applied in the following order.

    Samples are included from ``window_start`` (inclusive) to ``window_end`` (exclusive) ms after noun
    onset. A trial passes if its trackloss proportion in that window is at most ``max_loss``. A
    participant is included if they have at least ``min_trials`` passing trials in every condition.
    """

    window_start: int = 400
    window_end: int = 2000
    max_loss: float = 0.469
    min_trials: int = 2

    def __post_init__(self) -> None:
        if self.window_start >= self.window_end:
            raise ValueError("the response window must start before it ends")
        if not 0 <= self.max_loss < 1:
            raise ValueError("max_loss must be at least 0 and below 1")
        if self.min_trials < 1:
            raise ValueError("min_trials must be at least 1")

    @property
    def window(self) -> tuple[int, int]:
        return self.window_start, self.window_end


@dataclass(frozen=True)
class Settings:
    """User-configurable settings for a run: quality thresholds and time bin width."""

    gates: QualityThresholds = QualityThresholds()
    bin_ms: int = BIN_MS

    def __post_init__(self) -> None:
        if not isinstance(self.bin_ms, int) or self.bin_ms < 1:
            raise ValueError("bin_ms must be a whole number of at least 1")


@dataclass(frozen=True)
class GazeColumns:
    """Column mapping for a gaze table.

    Each name in ``aois`` refers to a boolean column ``<name>_look``. Summaries report the
    looking proportion for the first area of interest.
    """

    participant: tuple[str, ...] = PARTICIPANT_KEY
    trial: str = "trial_number"
    condition: str = "trial_type"
    conditions: tuple[str, ...] = TRIAL_TYPES
    time: str = "time_from_noun"
    trackloss: str = "trackloss"
    aois: tuple[str, ...] = ("target", "distractor")

    @property
    def trial_key(self) -> tuple[str, ...]:
        return (*self.participant, self.trial)


@dataclass(frozen=True)
class PupilColumns:
    """Column mapping for a pupil table.

    ``time`` is the time within the trial and ``event_time`` is the time relative to stimulus onset.
    ``position`` is an integer tie-breaker for samples with equal timestamps.
    """

    participant: tuple[str, ...] = ("study_id",)
    trial: str = "trial_number"
    condition: str = "trial_type"
    time: str = "time_from_zero"
    event_time: str = "time_from_article"
    position: str = "sample_seq"
    left: str = "pupil_left"
    right: str = "pupil_right"

    @property
    def trial_key(self) -> tuple[str, ...]:
        return (*self.participant, self.trial)


DEFAULT_THRESHOLDS = QualityThresholds()
DEFAULT_SETTINGS = Settings()
DEFAULT_GAZE_COLUMNS = GazeColumns()
DEFAULT_PUPIL_COLUMNS = PupilColumns()
