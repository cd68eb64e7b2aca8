"""The jobs, by domain.

A job is a function of a session and `source`, the folder of the raw tables, and returns its result
as a DataFrame. Jobs that store something take `target`, the warehouse folder, and mostly `landed`,
the landing range to take; without a target they work in a temporary warehouse. Searches and
reports read the warehouse in `target`, or derive what they need from `source` if there is none.
The transformations beside each job are plain functions of DataFrames.
"""
