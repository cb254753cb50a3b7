"""Line sources and result sinks: tables, text files, file streams, message
topics and folder writers."""
