"""DataFrame transformations. They perform no writes and are composed by the jobs in ``plans``."""
