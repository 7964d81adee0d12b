"""Helpers for scalable, skew-resistant query plans: size-checked broadcasts, ranking and staging."""
