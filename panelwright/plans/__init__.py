"""End-to-end jobs composed from the operators; see :mod:`panelwright.plans.jobs`."""
