"""Every job by its name, for the command line and tests.

A job is a public function of ``(spark, root)``, with defaults for any further
parameters, in one of the modules below. It returns a DataFrame.
"""

from __future__ import annotations

import inspect

from priorline.plans import anchors, audits, calibration, comparisons, features, modelling, scoring
from priorline.streaming import features as streaming_features, ingest, scores

MODULES = (
    anchors, features, audits, scoring, calibration, modelling, comparisons, ingest, streaming_features, scores,
)


def _is_job(function) -> bool:
    parameters = list(inspect.signature(function).parameters.values())
    return [p.name for p in parameters[:2]] == ["spark", "root"] and all(p.default is not p.empty for p in parameters[2:])


QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_") and _is_job(function)
}
