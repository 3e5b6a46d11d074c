"""Incremental jobs that update stored tables as new sales and stock data arrives."""
