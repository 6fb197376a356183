"""Deterministic statistical estimators and machine learning models for price data."""
