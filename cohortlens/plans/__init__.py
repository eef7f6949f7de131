"""Metric plans as DataFrame -> DataFrame functions, with reference SQL used by the tests."""
