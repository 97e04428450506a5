"""The models: staging, intermediate, marts, diagnostics and analytics built on them."""
