"""Statistical and machine learning models built on the warehouse and its feeds."""
