"""Shelftalk: collect, store and rate marketplace product reviews with Apache Spark."""
