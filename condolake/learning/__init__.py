"""Statistical models of prices, cancellations, residents and demand."""
