"""SQL expressions for 2D geometry in the image plane. A result is null if a required coordinate is missing."""

from __future__ import annotations

from typing import NamedTuple

from posewright.skeleton import MIN_TORSO, RATIO_EPSILON


class Point(NamedTuple):
    """A 2D point whose coordinates are SQL expressions."""

    x: str
    y: str


def finite_or_null(value: str) -> str:
    """Cast ``value`` to double, returning null if it is NaN or infinite."""
    return f"if(abs({value}) < double('inf'), double({value}), NULL)"


def landmark_to_point(landmark: str) -> Point:
    """Return the image coordinates of a landmark struct."""
    return Point(finite_or_null(f"{landmark}.x"), finite_or_null(f"{landmark}.y"))


def midpoint(a: Point, b: Point) -> Point:
    return Point(f"(({a.x} + {b.x}) / 2)", f"(({a.y} + {b.y}) / 2)")


def distance(a: Point, b: Point) -> str:
    delta = _offset(a, b)
    return f"sqrt(pow({delta.x}, 2) + pow({delta.y}, 2))"


def angle(a: Point, vertex: Point, c: Point) -> str:
    """Return the unsigned angle at ``vertex`` in degrees, or 0 if either vector has zero length.

    Unlike acos, atan2 needs no division or clipping and stays accurate for straight limbs.
    Adding 0 normalises a dot product of -0.0 to 0.0; otherwise atan2 would return 180 degrees.
    """
    u, v = _offset(a, vertex), _offset(c, vertex)
    return f"degrees(atan2(abs({u.x} * {v.y} - {u.y} * {v.x}), {u.x} * {v.x} + {u.y} * {v.y} + 0D))"


def body_scale(torso_length: str) -> str:
    return f"if({torso_length} < {MIN_TORSO}D, 1D, {torso_length})"


def ratio(numerator: str, denominator: str) -> str:
    return f"({numerator} / ({denominator} + {RATIO_EPSILON}D))"


def _offset(a: Point, b: Point) -> Point:
    return Point(f"({a.x} - {b.x})", f"({a.y} - {b.y})")
