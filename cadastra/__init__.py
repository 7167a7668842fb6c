"""cadastra: Spark jobs over property-registry extracts.

The package cleans and links registration cases, parties, titles, mortgages
and seizures, scores owners, matches purchases to the mortgages that financed
them, builds labelled borrower features, and prepares them for modelling with
exact stratified sampling and min-max scaling.  Everything is expressed as
DataFrame transformations so that Catalyst plans the work and it runs on any
cluster size.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
