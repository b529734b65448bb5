"""DataFrame-to-DataFrame building blocks of the fund jobs."""
