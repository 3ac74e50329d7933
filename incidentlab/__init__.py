"""incidentlab: Spark-native analytics for geolocated road-incident reports.

The library cleans report tables through audited steps, profiles them and
tests associations between their fields, trains and evaluates classifiers
that estimate whether a new report is genuine, and finds, describes and
names dense spatial hot spots with an exact distributed DBSCAN.

Every operator is a function from DataFrames (and column names) to a lazy
DataFrame; the ``plans`` package wires them into the standard reports
queries, the ``streaming`` package runs the incremental jobs.
"""

from incidentlab.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
