"""Extensions written against the library's public interfaces."""
