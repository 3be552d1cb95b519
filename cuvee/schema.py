"""Names and sizes of the wine data model."""

from __future__ import annotations

# The eleven measured features, in file and table order.
FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

# Column titles of a lab file's header line: the features, then the grade.
HEADER_TITLES = (
    "fixed acidity",
    "volatile acidity",
    "citric acid",
    "residual sugar",
    "chlorides",
    "free sulfur dioxide",
    "total sulfur dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
    "quality",
)

LABEL = "label"
NUM_FEATURES = len(FEATURES)
NUM_FIELDS = NUM_FEATURES + 1
NUM_CLASSES = 10
DELIMITER = ";"
