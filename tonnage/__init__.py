"""tonnage: material demand and impact estimation on Apache Spark.

Production targets of energy and transport scenarios are multiplied by
material intensities (kg of material per unit of production) and by impact
factors (impact per kg of material).  Coefficients live in a location tree
('/', '/<group>', '/<group>/<country>', then scenario segments) and are
inherited from the root down to each leaf, then interpolated over the leaf's
target years.  Everything is expressed as DataFrame operations so that the
work is planned by Catalyst and spread over the cluster.
"""
