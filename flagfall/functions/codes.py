"""Mappings between numeric taxi meter codes and their labels."""

from collections.abc import Mapping

from flagfall.functions.expressions import literal

FLEETS = ("yellow", "green")

UNKNOWN = "Unknown"

# Lookup tables for the trip records' meter vendors, payment types and rate codes.
VENDORS = {1: "Creative Mobile Technologies", 2: "VeriFone Inc."}
PAYMENTS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
RATECODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

CARD = PAYMENTS[1]
CASH = PAYMENTS[2]
STANDARD_RATE = RATECODES[1]


def code_to_label(code_expr: str, labels: Mapping[int, str]) -> str:
    """Map a code to its label, or to ``Unknown`` if the code is null or unmapped."""
    if not labels:
        return literal(UNKNOWN)
    cases = " ".join(
        f"WHEN {code} THEN {literal(label)}" for code, label in labels.items()
    )
    return f"CASE {code_expr} {cases} ELSE {literal(UNKNOWN)} END"


def label_to_code(label_expr: str, labels: Mapping[int, str]) -> str:
    """Map a label to its code, or to null if the label is unmapped."""
    cases = " ".join(
        f"WHEN {literal(label)} THEN {code}L" for code, label in labels.items()
    )
    return f"CASE {label_expr} {cases} END"
