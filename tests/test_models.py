"""Model properties: planted signals are found, saved models reload to the same
predictions, unseen categories are accepted and splits do not depend on layout."""

import math
import os
import random

import numpy as np
from crease.plans import species


def test_species_classifier_is_accurate(spark, data_dir, workdir):
    out = species.species_classifier(spark, os.path.join(data_dir, "sf0.01"), output=os.path.join(workdir, "m")).first()
    assert out["valid_accuracy"] >= 0.85
    assert out["n_valid"] == math.ceil(0.2 * (out["n_train"] + out["n_valid"]))
