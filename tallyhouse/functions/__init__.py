"""Scalar and aggregate expressions shared by the jobs, written as Spark SQL fragments."""
