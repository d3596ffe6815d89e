"""Flat, typed tables from day-sharded, nested app-analytics events, built with Spark."""
