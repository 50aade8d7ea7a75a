"""The delivery and payment marts, the model frames, the model runs and reports."""
