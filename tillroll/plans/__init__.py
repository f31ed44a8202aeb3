"""End-to-end jobs (:mod:`tillroll.plans.jobs`) and the named query catalog
(:mod:`tillroll.plans.catalog`)."""
