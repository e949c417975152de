"""Growth curve model definitions. A term 'a:b' is the interaction (product) of columns a and b."""

from dataclasses import dataclass, replace

from gazeframe.design import CODED, MIXED, SINGLE, TRACKED
from gazeframe.operators.mixed_models import INTERCEPT, MixedModel

# Maps each contrast column to its factor and level codes.
CONTRASTS = {
    "type_c": ("trial_type", {MIXED: -0.5, SINGLE: 0.5}),
    "site_c": ("site", {TRACKED: -0.5, CODED: 0.5}),
    "dom_c": ("study_lang_dom", {"dom": -0.5, "non": 0.5}),
}

# Display labels for model columns in report tables.
LABELS = {
    INTERCEPT: "Intercept",
    "poly1": "Time (Linear)",
    "poly2": "Time (Quadratic)",
    "type_c": "Trial type",
    "dom_c": "Language dominance",
    "site_c": "Testing location",
    "edu_years": "Parental education",
    "vocab_total": "Vocabulary",
}


@dataclass(frozen=True)
class ModelStep:
    """A nested model defined by its parent and the fixed-effect terms it adds."""

    parent: str
    added: tuple[str, ...]


def _build_moderator_step(covariate: str) -> ModelStep:
    return ModelStep("m1", (covariate, f"type_c:{covariate}"))


_PUBLISHED_STEPS = {
    "m1": ModelStep("base", ("type_c",)),
    "m2": ModelStep("m1", ("type_c:poly1",)),
    "m3": _build_moderator_step("dom_c"),
    "m4": _build_moderator_step("site_c"),
    "m5": _build_moderator_step("edu_years"),
    "m6": _build_moderator_step("vocab_total"),
}
_EXPLORATORY_STEPS = {
    "site_0": _build_moderator_step("site_c"),
    "site_1": ModelStep("site_0", ("site_c:poly1",)),
    "site_2": ModelStep("site_1", ("site_c:poly2",)),
    "site_dom": ModelStep("site_2", ("dom_c",)),
    "edu_0": _build_moderator_step("edu_years"),
    "edu_1": ModelStep("edu_0", ("edu_years:poly1",)),
    "edu_2": ModelStep("edu_1", ("edu_years:poly2",)),
    "mix_0": _build_moderator_step("lang_mix"),
    "mix_1": ModelStep("mix_0", ("lang_mix:poly1",)),
    "mix_2": ModelStep("mix_1", ("lang_mix:poly2",)),
    "vocab_0": _build_moderator_step("vocab_total"),
    "vocab_1": ModelStep("vocab_0", ("vocab_total:poly1",)),
}
MODEL_STEPS = _PUBLISHED_STEPS | _EXPLORATORY_STEPS

# Every model has a quadratic curve with per-participant random effects on all three terms.
_CURVE_TERMS = (INTERCEPT, "poly1", "poly2")


def build_nested_model(name: str, *extra_terms: str) -> MixedModel:
    """Build the 'base' model or one from ``MODEL_STEPS``, adding any ``extra_terms`` as fixed effects."""
    if name == "base":
        return MixedModel(fixed=(*_CURVE_TERMS, *extra_terms), random=_CURVE_TERMS)
    return build_nested_model(
        MODEL_STEPS[name].parent, *MODEL_STEPS[name].added, *extra_terms
    )


def build_parent_model(name: str) -> MixedModel:
    """Build the parent of a model in ``MODEL_STEPS``, restricted to the rows the child model can use."""
    parent = build_nested_model(MODEL_STEPS[name].parent)
    return replace(parent, requires=build_nested_model(name).columns - parent.columns)


PUBLISHED_MODELS = {
    name: build_nested_model(name) for name in ("base", *_PUBLISHED_STEPS)
}
EXPLORATORY_MODELS = {name: build_nested_model(name) for name in _EXPLORATORY_STEPS}
RANDOM_SLOPE_MODELS = {
    name: replace(build_nested_model(name), random=(*_CURVE_TERMS, "type_c"))
    for name in ("site_2", "edu_1", "mix_1")
}

TRIAL_TYPE_MODEL = PUBLISHED_MODELS["m1"]
SITE_MODEL = EXPLORATORY_MODELS["site_2"]
FINAL_MODELS = {
    "site": SITE_MODEL,
    "site_dom": EXPLORATORY_MODELS["site_dom"],
    "site_type_dom": build_nested_model("site_2", "mixed:dom_c", "single:dom_c"),
    "site_dominant_only": replace(SITE_MODEL, requires=frozenset({"heard_dominant"})),
}
