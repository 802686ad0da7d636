"""Text toxicity scoring with a small recurrent neural network trained on labelled documents."""
