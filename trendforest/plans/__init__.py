"""Whole preparations and studies composed from the operators."""
