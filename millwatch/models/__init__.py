"""Machine learning models: remaining useful life, failure probability and operating modes."""
