"""DataFrame operators of the trend pipeline; none of them writes or acts."""
