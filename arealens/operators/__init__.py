"""DataFrame-to-DataFrame operators that the jobs in ``arealens.plans`` compose."""
